-- One-minute bars with name, primary exchange and type from the latest snapshot on or before the bar's New York day.
WITH stored AS (
    SELECT ticker, CASE WHEN regexp_matches(snapshot_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$') THEN TRY_CAST(substr(snapshot_file, 1, 10) AS DATE) END AS time, coalesce(name, '') AS name, coalesce(primary_exchange, '') AS primary_exchange, coalesce(type, '') AS type, coalesce(cik, '') AS cik, coalesce(composite_figi, '') AS composite_figi, coalesce(share_class_figi, '') AS share_class_figi, coalesce(phone_number, '') AS phone_number, coalesce(description, '') AS description, sic_code, coalesce(ticker_root, '') AS ticker_root, coalesce(homepage_url, '') AS homepage_url, total_employees, list_date, share_class_shares_outstanding, weighted_shares_outstanding
    FROM tickers WHERE len(list_filter([
        CASE WHEN CASE WHEN regexp_matches(snapshot_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$') THEN TRY_CAST(substr(snapshot_file, 1, 10) AS DATE) END IS NULL THEN 'snapshot_file' END,
        CASE WHEN sic_code IS NOT NULL AND sic_code NOT BETWEEN 0 AND 65535 THEN 'sic_code' END,
        CASE WHEN total_employees IS NOT NULL AND total_employees NOT BETWEEN 0 AND 4294967295 THEN 'total_employees' END
    ], lambda r: r IS NOT NULL)) = 0
),
snaps AS (SELECT DISTINCT ticker, time, name, primary_exchange, type FROM stored),
bars AS (
SELECT * FROM (WITH valid AS (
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
    SELECT * FROM valid
    WHERE correction = 0 AND price != 0 AND size != 0
      AND NOT list_has_any(conditions, [10, 15, 16, 17, 18, 19, 21, 22, 23, 24, 29, 30, 33, 38, 40, 46, 52, 53]::SMALLINT[])
)
SELECT
    ticker,
    make_timestamp((time_ns // 60000000000) * 60000000) AS time,
    first(price ORDER BY time_ns, sequence_number) AS open,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY time_ns, sequence_number) AS close,
    sum(size)::BIGINT AS volume,
    sum(price::DECIMAL(27, 10) * size::DECIMAL(10, 0))::DOUBLE / nullif(sum(size), 0)::DOUBLE AS vwap,
    count(*)::BIGINT AS count
FROM kept
GROUP BY ticker, time_ns // 60000000000
)),
dated AS (SELECT *, CAST(timezone('America/New_York', timezone('UTC', time)) AS DATE) AS bar_date FROM bars)
SELECT d.ticker, d.time, d.open, d.high, d.low, d.close, d.volume, d.vwap, d.count, s.name, s.primary_exchange, s.type
FROM dated d ASOF LEFT JOIN snaps s ON d.ticker = s.ticker AND d.bar_date >= s.time
