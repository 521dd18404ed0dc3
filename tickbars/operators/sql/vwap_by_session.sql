-- VWAP per ticker, New York day and clock session of trades allowed to update intraday bars.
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
kept AS (
    SELECT *, timezone('America/New_York', timezone('UTC', make_timestamp(time_ns // 1000))) AS local_time
    FROM valid
    WHERE correction = 0 AND price != 0 AND size != 0
      AND NOT list_has_any(conditions, [10, 15, 16, 17, 18, 19, 21, 22, 23, 24, 29, 30, 33, 38, 40, 46, 52, 53]::SMALLINT[])
)
SELECT ticker, CAST(local_time AS DATE) AS trade_date,
    CASE WHEN CAST(local_time AS TIME) < TIME '09:30:00' THEN 'pre'
         WHEN CAST(local_time AS TIME) < TIME '16:00:00' THEN 'regular' ELSE 'post' END AS session,
    count(*)::BIGINT AS trades, sum(size)::BIGINT AS volume,
    sum(price::DECIMAL(27, 10) * size::DECIMAL(10, 0))::DOUBLE / nullif(sum(size), 0)::DOUBLE AS vwap,
    count(*) FILTER (WHERE list_has_any(conditions, [12]::SMALLINT[]))::BIGINT AS form_t_trades
FROM kept
GROUP BY 1, 2, 3
