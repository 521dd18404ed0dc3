-- Valid trades delivered in a file dated differently from their New York trade date.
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
)
SELECT ticker, time_ns, sequence_number, source_file, trade_date, file_date,
    (file_date - trade_date)::INT AS days_late
FROM (SELECT *, CAST(timezone('America/New_York', timezone('UTC', make_timestamp(time_ns // 1000))) AS DATE) AS trade_date, CASE WHEN regexp_matches(source_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(source_file, 1, 10) AS DATE) END AS file_date FROM valid)
WHERE trade_date IS DISTINCT FROM file_date
