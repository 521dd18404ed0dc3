-- Chains of corrections reduced to the trade that stands, at its first time.
WITH RECURSIVE valid AS (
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
prints AS (
    SELECT DISTINCT ON (ticker, time_ns, sequence_number) ticker, (time_ns, sequence_number) AS print, price, size, conditions, correction
    FROM valid
),
links AS (
    SELECT DISTINCT n.ticker, (n.time_ns, n.sequence_number) AS a, (original_time_ns, original_sequence_number) AS b
    FROM correction_notices n
    JOIN prints p ON p.ticker = n.ticker AND p.print = (n.time_ns, n.sequence_number) AND p.correction <> 0
),
both_ways AS (SELECT ticker, a, b FROM links UNION SELECT ticker, b, a FROM links),
reached AS (
    SELECT ticker, a, b FROM both_ways
    UNION
    SELECT r.ticker, r.a, l.b FROM reached r JOIN both_ways l ON l.ticker = r.ticker AND l.a = r.b
),
firsts AS (SELECT ticker, a AS print, min(b) AS first FROM reached GROUP BY ticker, a),
trades_of AS (
    SELECT p.*, coalesce(f.first, p.print) AS first
    FROM prints p LEFT JOIN firsts f USING (ticker, print)
    WHERE f.first IS NOT NULL OR p.correction = 0
),
latest AS (
    SELECT ticker, first, arg_max((price, size, conditions, correction), print) AS l, count(*) AS prints
    FROM trades_of GROUP BY ticker, first
)
SELECT ticker, first[1], first[2], l[1], l[2], l[3], l[4], prints FROM latest WHERE l[4] NOT IN (7, 8, 10, 11)
