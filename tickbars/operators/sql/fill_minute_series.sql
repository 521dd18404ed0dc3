-- 390 minutes per ticker and New York day with a live bar, closes carried forward within the day.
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
bars AS (
    SELECT ticker, CAST(timezone('America/New_York', timezone('UTC', make_timestamp(time_ns // 1000))) AS DATE) AS day, time_ns // 60000000000 AS minute,
        last(price ORDER BY time_ns, sequence_number) AS close, sum(size) AS volume, count(*) AS n
    FROM valid WHERE correction = 0 AND price != 0 AND size != 0 AND NOT list_has_any(conditions, [10, 15, 16, 17, 18, 19, 21, 22, 23, 24, 29, 30, 33, 38, 40, 46, 52, 53]::SMALLINT[])
    GROUP BY ALL
),
grid AS (
    SELECT d.ticker, d.day, timezone('America/New_York', CAST(d.day AS TIMESTAMP) + to_minutes(CAST(570 + m.i AS BIGINT))) AS time
    FROM (SELECT DISTINCT ticker, day FROM bars) d, (SELECT unnest(range(390)) AS i) m
)
SELECT g.ticker, timezone('UTC', g.time) AS time, b.close,
    CAST(CASE WHEN b.minute = epoch(g.time) // 60 THEN b.volume ELSE 0 END AS BIGINT) AS volume,
    CASE WHEN b.minute = epoch(g.time) // 60 THEN b.n ELSE 0 END AS count
FROM (SELECT *, CAST(epoch(time) AS BIGINT) // 60 AS minute FROM grid) g
ASOF LEFT JOIN bars b ON g.ticker = b.ticker AND g.day = b.day AND g.minute >= b.minute
