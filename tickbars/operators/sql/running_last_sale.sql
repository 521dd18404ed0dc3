-- The last sale price standing after each valid trade of a ticker's New York day.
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
flagged AS (
    SELECT *, CAST(timezone('America/New_York', timezone('UTC', make_timestamp(time_ns // 1000))) AS DATE) AS day,
        list_has_any(conditions, [2, 7, 15, 16, 20, 21, 29, 37, 52, 53]::SMALLINT[]) AS never,
        list_has_any(conditions, [10, 22, 32, 33]::SMALLINT[]) AS if_empty
    FROM valid
)
SELECT ticker, time_ns, sequence_number, price, coalesce(
    last_value(CASE WHEN NOT never AND NOT if_empty THEN price END IGNORE NULLS) OVER w,
    first_value(CASE WHEN NOT never AND if_empty THEN price END IGNORE NULLS) OVER w) AS last_price
FROM flagged
WINDOW w AS (PARTITION BY ticker, day ORDER BY time_ns, sequence_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
