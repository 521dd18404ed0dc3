-- Attributes of each ticker that differ from its previous snapshot.
WITH stored AS (
    SELECT ticker, CASE WHEN regexp_matches(snapshot_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$') THEN TRY_CAST(substr(snapshot_file, 1, 10) AS DATE) END AS time, coalesce(name, '') AS name, coalesce(primary_exchange, '') AS primary_exchange, coalesce(type, '') AS type, coalesce(cik, '') AS cik, coalesce(composite_figi, '') AS composite_figi, coalesce(share_class_figi, '') AS share_class_figi, coalesce(phone_number, '') AS phone_number, coalesce(description, '') AS description, sic_code, coalesce(ticker_root, '') AS ticker_root, coalesce(homepage_url, '') AS homepage_url, total_employees, list_date, share_class_shares_outstanding, weighted_shares_outstanding
    FROM tickers WHERE len(list_filter([
        CASE WHEN CASE WHEN regexp_matches(snapshot_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$') THEN TRY_CAST(substr(snapshot_file, 1, 10) AS DATE) END IS NULL THEN 'snapshot_file' END,
        CASE WHEN sic_code IS NOT NULL AND sic_code NOT BETWEEN 0 AND 65535 THEN 'sic_code' END,
        CASE WHEN total_employees IS NOT NULL AND total_employees NOT BETWEEN 0 AND 4294967295 THEN 'total_employees' END
    ], lambda r: r IS NOT NULL)) = 0
),
snaps AS (SELECT DISTINCT * FROM stored),
paired AS (
    SELECT *, lag(time) OVER w AS previous_time,
        lag(name) OVER w AS p_name, lag(primary_exchange) OVER w AS p_primary_exchange, lag(type) OVER w AS p_type, lag(cik) OVER w AS p_cik, lag(composite_figi) OVER w AS p_composite_figi, lag(share_class_figi) OVER w AS p_share_class_figi, lag(phone_number) OVER w AS p_phone_number, lag(description) OVER w AS p_description, lag(sic_code) OVER w AS p_sic_code, lag(ticker_root) OVER w AS p_ticker_root, lag(homepage_url) OVER w AS p_homepage_url, lag(total_employees) OVER w AS p_total_employees, lag(list_date) OVER w AS p_list_date, lag(share_class_shares_outstanding) OVER w AS p_share_class_shares_outstanding, lag(weighted_shares_outstanding) OVER w AS p_weighted_shares_outstanding
    FROM snaps WINDOW w AS (PARTITION BY ticker ORDER BY time)
)
SELECT * FROM (
    SELECT ticker, time, 'name' AS field, previous_time FROM paired WHERE name IS DISTINCT FROM p_name
    UNION ALL SELECT ticker, time, 'primary_exchange' AS field, previous_time FROM paired WHERE primary_exchange IS DISTINCT FROM p_primary_exchange
    UNION ALL SELECT ticker, time, 'type' AS field, previous_time FROM paired WHERE type IS DISTINCT FROM p_type
    UNION ALL SELECT ticker, time, 'cik' AS field, previous_time FROM paired WHERE cik IS DISTINCT FROM p_cik
    UNION ALL SELECT ticker, time, 'composite_figi' AS field, previous_time FROM paired WHERE composite_figi IS DISTINCT FROM p_composite_figi
    UNION ALL SELECT ticker, time, 'share_class_figi' AS field, previous_time FROM paired WHERE share_class_figi IS DISTINCT FROM p_share_class_figi
    UNION ALL SELECT ticker, time, 'phone_number' AS field, previous_time FROM paired WHERE phone_number IS DISTINCT FROM p_phone_number
    UNION ALL SELECT ticker, time, 'description' AS field, previous_time FROM paired WHERE description IS DISTINCT FROM p_description
    UNION ALL SELECT ticker, time, 'sic_code' AS field, previous_time FROM paired WHERE sic_code IS DISTINCT FROM p_sic_code
    UNION ALL SELECT ticker, time, 'ticker_root' AS field, previous_time FROM paired WHERE ticker_root IS DISTINCT FROM p_ticker_root
    UNION ALL SELECT ticker, time, 'homepage_url' AS field, previous_time FROM paired WHERE homepage_url IS DISTINCT FROM p_homepage_url
    UNION ALL SELECT ticker, time, 'total_employees' AS field, previous_time FROM paired WHERE total_employees IS DISTINCT FROM p_total_employees
    UNION ALL SELECT ticker, time, 'list_date' AS field, previous_time FROM paired WHERE list_date IS DISTINCT FROM p_list_date
    UNION ALL SELECT ticker, time, 'share_class_shares_outstanding' AS field, previous_time FROM paired WHERE share_class_shares_outstanding IS DISTINCT FROM p_share_class_shares_outstanding
    UNION ALL SELECT ticker, time, 'weighted_shares_outstanding' AS field, previous_time FROM paired WHERE weighted_shares_outstanding IS DISTINCT FROM p_weighted_shares_outstanding
) WHERE previous_time IS NOT NULL
