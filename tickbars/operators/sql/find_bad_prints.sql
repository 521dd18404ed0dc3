-- Live trades that differ by over 1 % from the median of up to ten trades on either side.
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
    SELECT DISTINCT ticker, time_ns, sequence_number, price, CAST(timezone('America/New_York', timezone('UTC', make_timestamp(time_ns // 1000))) AS DATE) AS day
    FROM valid
    WHERE correction = 0 AND price <> 0 AND size <> 0
      AND NOT list_has_any(conditions, [10, 15, 16, 17, 18, 19, 21, 22, 23, 24, 29, 30, 33, 38, 40, 46, 52, 53]::SMALLINT[])
),
around AS (
    SELECT *, list_sort(list(price) OVER (PARTITION BY ticker, day ORDER BY time_ns, sequence_number
        ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW)) AS prices
    FROM live
)
SELECT ticker, time_ns, sequence_number, price, prices[(len(prices) + 1) // 2] AS median
FROM around
WHERE len(prices) > 0 AND abs(price - median) > CAST(0.01 AS DOUBLE) * abs(median)
