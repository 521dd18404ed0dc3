-- Daily close valued by weighted shares outstanding of the latest snapshot on or before that day.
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
stored AS (
    SELECT ticker, CASE WHEN regexp_matches(snapshot_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$') THEN TRY_CAST(substr(snapshot_file, 1, 10) AS DATE) END AS time, coalesce(name, '') AS name, coalesce(primary_exchange, '') AS primary_exchange, coalesce(type, '') AS type, coalesce(cik, '') AS cik, coalesce(composite_figi, '') AS composite_figi, coalesce(share_class_figi, '') AS share_class_figi, coalesce(phone_number, '') AS phone_number, coalesce(description, '') AS description, sic_code, coalesce(ticker_root, '') AS ticker_root, coalesce(homepage_url, '') AS homepage_url, total_employees, list_date, share_class_shares_outstanding, weighted_shares_outstanding
    FROM tickers WHERE len(list_filter([
        CASE WHEN CASE WHEN regexp_matches(snapshot_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$') THEN TRY_CAST(substr(snapshot_file, 1, 10) AS DATE) END IS NULL THEN 'snapshot_file' END,
        CASE WHEN sic_code IS NOT NULL AND sic_code NOT BETWEEN 0 AND 65535 THEN 'sic_code' END,
        CASE WHEN total_employees IS NOT NULL AND total_employees NOT BETWEEN 0 AND 4294967295 THEN 'total_employees' END
    ], lambda r: r IS NOT NULL)) = 0
),
daily AS (
    SELECT ticker, CAST(timezone('America/New_York', timezone('UTC', make_timestamp(time_ns // 1000))) AS DATE) AS date, last(price ORDER BY time_ns, sequence_number) AS close
    FROM valid WHERE (NOT list_has_any(conditions, [12]::SMALLINT[]) AND (correction = 0 AND price != 0 AND size != 0 AND NOT list_has_any(conditions, [10, 15, 16, 17, 18, 19, 21, 22, 23, 24, 29, 30, 33, 38, 40, 46, 52, 53]::SMALLINT[])))
    GROUP BY ticker, date
),
snaps AS (SELECT DISTINCT ticker, time, weighted_shares_outstanding FROM stored)
SELECT d.ticker, d.date, d.close, s.weighted_shares_outstanding,
    d.close * s.weighted_shares_outstanding AS market_cap
FROM daily d ASOF LEFT JOIN snaps s ON d.ticker = s.ticker AND d.date >= s.time
