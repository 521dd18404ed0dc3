-- What each day's files brought in trades and snapshots, and where the two disagree.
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
traded AS (
    SELECT substr(source_file, 1, 10) AS day, count(*) AS valid_rows, count(DISTINCT (ticker, time_ns, sequence_number)) AS prints FROM valid GROUP BY day
),
brought AS (SELECT substr(source_file, 1, 10) AS day, count(*) AS trade_rows FROM trades GROUP BY day),
listed AS (SELECT substr(snapshot_file, 1, 10) AS day, count(*) AS snapshot_rows FROM tickers GROUP BY day),
in_trades AS (SELECT DISTINCT substr(source_file, 1, 10) AS day, ticker FROM valid),
in_snapshots AS (SELECT DISTINCT substr(snapshot_file, 1, 10) AS day, ticker FROM tickers),
unlisted AS (SELECT day, count(*) AS n FROM (FROM in_trades EXCEPT FROM in_snapshots) GROUP BY day),
untraded AS (SELECT day, count(*) AS n FROM (FROM in_snapshots EXCEPT FROM in_trades) GROUP BY day)
SELECT day, coalesce(trade_rows, 0) AS trade_rows, coalesce(trade_rows, 0) - coalesce(valid_rows, 0) AS invalid_rows,
    coalesce(valid_rows - prints, 0) AS repeated_rows, coalesce(snapshot_rows, 0) AS snapshot_rows,
    coalesce(unlisted.n, 0) AS unlisted_tickers, coalesce(untraded.n, 0) AS untraded_tickers
FROM brought FULL JOIN listed USING (day) LEFT JOIN traded USING (day) LEFT JOIN unlisted USING (day) LEFT JOIN untraded USING (day)
