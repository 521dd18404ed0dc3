-- Daily prints, volume and share of the day's volume per venue.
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
per AS (
    SELECT CAST(timezone('America/New_York', timezone('UTC', make_timestamp(time_ns // 1000))) AS DATE) AS trade_date, exchange, count(*)::BIGINT AS prints,
        coalesce(sum(size) FILTER (WHERE NOT list_has_any(conditions, [15, 16, 38]::SMALLINT[])), 0)::BIGINT AS volume
    FROM valid GROUP BY 1, 2
)
SELECT trade_date, exchange, prints, volume,
    volume::DOUBLE / nullif(sum(volume) OVER (PARTITION BY trade_date), 0)::DOUBLE AS volume_share
FROM per
