-- Row count of every stored table after the rebuild.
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
kept AS (SELECT * FROM valid WHERE (correction = 0 AND price != 0 AND size != 0 AND NOT list_has_any(conditions, [10, 15, 16, 17, 18, 19, 21, 22, 23, 24, 29, 30, 33, 38, 40, 46, 52, 53]::SMALLINT[]))),
stored AS (
    SELECT ticker, CASE WHEN regexp_matches(snapshot_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$') THEN TRY_CAST(substr(snapshot_file, 1, 10) AS DATE) END AS time, coalesce(name, '') AS name, coalesce(primary_exchange, '') AS primary_exchange, coalesce(type, '') AS type, coalesce(cik, '') AS cik, coalesce(composite_figi, '') AS composite_figi, coalesce(share_class_figi, '') AS share_class_figi, coalesce(phone_number, '') AS phone_number, coalesce(description, '') AS description, sic_code, coalesce(ticker_root, '') AS ticker_root, coalesce(homepage_url, '') AS homepage_url, total_employees, list_date, share_class_shares_outstanding, weighted_shares_outstanding
    FROM tickers WHERE len(list_filter([
        CASE WHEN CASE WHEN regexp_matches(snapshot_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$') THEN TRY_CAST(substr(snapshot_file, 1, 10) AS DATE) END IS NULL THEN 'snapshot_file' END,
        CASE WHEN sic_code IS NOT NULL AND sic_code NOT BETWEEN 0 AND 65535 THEN 'sic_code' END,
        CASE WHEN total_employees IS NOT NULL AND total_employees NOT BETWEEN 0 AND 4294967295 THEN 'total_employees' END
    ], lambda r: r IS NOT NULL)) = 0
)
SELECT 'trades' AS "table", count(*)::BIGINT AS rows FROM valid
UNION ALL SELECT 'tickers', count(*) FROM stored
UNION ALL SELECT 'agg1m', count(DISTINCT (ticker, time_ns // 60000000000)) FROM kept
UNION ALL SELECT 'agg1d', count(DISTINCT (ticker, CAST(timezone('America/New_York', timezone('UTC', make_timestamp(time_ns // 1000))) AS DATE))) FROM kept WHERE NOT list_has_any(conditions, [12]::SMALLINT[])
UNION ALL SELECT 'agg1d_intra', count(DISTINCT (ticker, CAST(timezone('America/New_York', timezone('UTC', make_timestamp(time_ns // 1000))) AS DATE))) FROM kept
UNION ALL SELECT 'agg1m_cons', (SELECT count(*) FROM (SELECT * FROM (
    SELECT ticker, time,
        first(price ORDER BY time_ns, sequence_number) FILTER (WHERE pe) AS open,
        max(price) FILTER (WHERE pe) AS high,
        min(price) FILTER (WHERE pe) AS low,
        last(price ORDER BY time_ns, sequence_number) FILTER (WHERE pe) AS close,
        coalesce(sum(size) FILTER (WHERE ve), 0)::BIGINT AS volume,
        sum(price::DECIMAL(27, 10) * size::DECIMAL(10, 0))::DOUBLE / nullif(sum(size), 0)::DOUBLE AS vwap,
        count(*)::BIGINT AS n
    FROM (
        SELECT *, make_timestamp((time_ns // 60000000000) * 60000000) AS time,
            NOT list_has_any(conditions, [2, 7, 15, 16, 20, 21, 29, 37, 52, 53]::SMALLINT[]) AS pe,
            NOT list_has_any(conditions, [15, 16, 38]::SMALLINT[]) AS ve
        FROM valid
    )
    GROUP BY ticker, time
) WHERE open != 0 AND high != 0 AND low != 0 AND close != 0))
UNION ALL SELECT 'agg1d_cons', (SELECT count(*) FROM (SELECT * FROM (
    SELECT ticker, time,
        first(price ORDER BY time_ns, sequence_number) FILTER (WHERE pe) AS open,
        max(price) FILTER (WHERE pe) AS high,
        min(price) FILTER (WHERE pe) AS low,
        last(price ORDER BY time_ns, sequence_number) FILTER (WHERE pe) AS close,
        coalesce(sum(size) FILTER (WHERE ve), 0)::BIGINT AS volume,
        sum(price::DECIMAL(27, 10) * size::DECIMAL(10, 0))::DOUBLE / nullif(sum(size), 0)::DOUBLE AS vwap,
        count(*)::BIGINT AS n
    FROM (
        SELECT *, timezone('UTC', timezone('America/New_York', date_trunc('day', timezone('America/New_York', timezone('UTC', make_timestamp(time_ns // 1000)))))) AS time,
            NOT list_has_any(conditions, [2, 7, 15, 16, 20, 21, 29, 37, 52, 53]::SMALLINT[]) AS pe,
            NOT list_has_any(conditions, [15, 16, 38]::SMALLINT[]) AS ve
        FROM valid
    )
    GROUP BY ticker, time
) WHERE open != 0 AND high != 0 AND low != 0 AND close != 0))
