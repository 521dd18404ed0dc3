-- The listing venue's last official close of each ticker and day, or the last sale where there is none.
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
records AS (
    SELECT i AS position, json_extract(response, '$.results[' || i || ']') AS record
    FROM (SELECT response, unnest(range(json_array_length(response, '$.results')::BIGINT)) AS i
          FROM (SELECT * FROM exchange_feed ORDER BY fetched_at DESC LIMIT 1))
),
venues AS (
    SELECT json_extract(record, '$.id')::INT AS id, arg_max_null(json_extract_string(record, '$.mic'), position) AS mic
    FROM records GROUP BY id
),
snapshots AS (
    SELECT DISTINCT ticker, TRY_CAST(substr(snapshot_file, 1, 10) AS DATE) AS date, primary_exchange
    FROM tickers
    WHERE regexp_matches(snapshot_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$')
      AND coalesce(sic_code BETWEEN 0 AND 65535, true) AND coalesce(total_employees BETWEEN 0 AND 4294967295, true)
),
dated AS (SELECT *, CAST(timezone('America/New_York', timezone('UTC', make_timestamp(time_ns // 1000))) AS DATE) AS date FROM valid),
listed AS (
    SELECT d.ticker, d.date, s.primary_exchange
    FROM (SELECT DISTINCT ticker, date FROM dated) d ASOF JOIN snapshots s ON d.ticker = s.ticker AND d.date >= s.date
),
official AS (
    SELECT ticker, date, arg_max(price, (time_ns, sequence_number)) AS price
    FROM dated JOIN listed USING (ticker, date) JOIN venues v ON v.id = exchange AND mic = primary_exchange AND mic <> ''
    WHERE correction = 0 AND price <> 0 AND list_has_any(conditions, [15, 38]::SMALLINT[])
    GROUP BY ticker, date
),
last AS (
    SELECT ticker, date, arg_max(price, (time_ns, sequence_number)) AS price
    FROM dated
    WHERE correction = 0 AND price <> 0 AND size <> 0
      AND NOT list_has_any(conditions, [10, 12, 15, 16, 17, 18, 19, 21, 22, 23, 24, 29, 30, 33, 38, 40, 46, 52, 53]::SMALLINT[])
    GROUP BY ticker, date
)
SELECT ticker, date, coalesce(o.price, l.price) AS close, CASE WHEN o.price IS NULL THEN 'last' ELSE 'official' END AS source
FROM official o FULL JOIN last l USING (ticker, date)
