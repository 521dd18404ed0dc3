-- Daily trade files to load up to 2024-03-15, newest first.
SELECT path, file_date, row_number() OVER (ORDER BY path DESC)::INT AS load_order
FROM (SELECT DISTINCT source_file AS path, CASE WHEN regexp_matches(source_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(source_file, 1, 10) AS DATE) END AS file_date FROM trades)
WHERE file_date <= DATE '2024-03-15'
