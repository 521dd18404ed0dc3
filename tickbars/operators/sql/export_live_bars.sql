-- Live one-minute bars of ticker QXZ in the export format.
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
    SELECT ticker, time,
        first(price ORDER BY time_ns, sequence_number) AS open,
        max(price) AS high, min(price) AS low,
        last(price ORDER BY time_ns, sequence_number) AS close,
        sum(size)::BIGINT AS volume,
        sum(price::DECIMAL(27, 10) * size::DECIMAL(10, 0))::DOUBLE / nullif(sum(size), 0)::DOUBLE AS vwap,
        count(*)::BIGINT AS n
    FROM (SELECT *, make_timestamp((time_ns // 60000000000) * 60000000) AS time FROM valid WHERE (correction = 0 AND price != 0 AND size != 0 AND NOT list_has_any(conditions, [10, 15, 16, 17, 18, 19, 21, 22, 23, 24, 29, 30, 33, 38, 40, 46, 52, 53]::SMALLINT[])))
    GROUP BY ticker, time
)
SELECT regexp_replace(CAST((volume)::DOUBLE AS VARCHAR), '\.0$', '') AS volume,
    CASE WHEN vwap IS NULL OR isnan(vwap) THEN 'null' ELSE regexp_replace(CAST((round_even(vwap * 10000, 0) / 10000)::DOUBLE AS VARCHAR), '\.0$', '') END AS vwap,
    regexp_replace(CAST((open)::DOUBLE AS VARCHAR), '\.0$', '') AS open, regexp_replace(CAST((close)::DOUBLE AS VARCHAR), '\.0$', '') AS close, regexp_replace(CAST((high)::DOUBLE AS VARCHAR), '\.0$', '') AS high, regexp_replace(CAST((low)::DOUBLE AS VARCHAR), '\.0$', '') AS low,
    (epoch(time)::BIGINT * 1000) AS time_ms, n
FROM bars
WHERE ticker = 'QXZ'
