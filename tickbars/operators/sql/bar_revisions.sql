-- Each daily bar over the trades of every file up to each one that brought some.
WITH valid AS (
    SELECT * FROM trades
    WHERE tape BETWEEN 1 AND 3
      AND (exchange BETWEEN 1 AND 21 OR exchange = 62)
      AND (trf IS NULL OR trf BETWEEN 1 AND 21 OR trf = 62)
      AND size BETWEEN 0 AND 4294967295
      AND correction BETWEEN 0 AND 255
      AND conditions IS NOT NULL
      AND len(list_filter(conditions, lambda c: c IS NULL OR c < 0 OR c > 255)) = 0
      AND isfinite(price)
),
live AS (
    SELECT *, CAST(timezone('America/New_York', timezone('UTC', make_timestamp(time_ns // 1000))) AS DATE) AS day
    FROM valid
    WHERE correction = 0 AND price <> 0 AND size <> 0
      AND NOT list_has_any(conditions, [10, 15, 16, 17, 18, 19, 21, 22, 23, 24, 29, 30, 33, 38, 40, 46, 52, 53]::SMALLINT[])
      AND NOT list_contains(conditions, 12)
),
files AS (
    SELECT ticker, day, source_file, row_number() OVER (PARTITION BY ticker, day ORDER BY source_file) AS revision
    FROM (SELECT DISTINCT ticker, day, source_file FROM live)
)
SELECT f.ticker, timezone('UTC', timezone('America/New_York', CAST(f.day AS TIMESTAMP))) AS time, f.source_file, f.revision,
    arg_min(price, (time_ns, sequence_number)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (time_ns, sequence_number)) AS close, CAST(sum(size) AS BIGINT) AS volume,
    sum(price::DECIMAL(27, 10) * size::DECIMAL(10, 0))::DOUBLE / sum(size)::DOUBLE AS vwap, count(*) AS count
FROM files f JOIN live l ON l.ticker = f.ticker AND l.day = f.day AND l.source_file <= f.source_file
GROUP BY ALL
