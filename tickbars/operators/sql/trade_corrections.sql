WITH prints AS (
  SELECT DISTINCT ON (ticker, time_ns, sequence_number) ticker, time_ns, sequence_number, price, size, correction
  FROM trades
  WHERE tape BETWEEN 1 AND 3
    AND (exchange BETWEEN 1 AND 21 OR exchange = 62)
    AND (trf IS NULL OR trf BETWEEN 1 AND 21 OR trf = 62)
    AND size BETWEEN 0 AND 4294967295
    AND correction BETWEEN 0 AND 255
    AND len(list_filter(conditions, lambda c: c NOT BETWEEN 0 AND 255)) = 0
    AND isfinite(price)
), links AS (
  SELECT DISTINCT ticker, time_ns, sequence_number, original_time_ns, original_sequence_number FROM correction_notices
)
SELECT p.ticker, p.time_ns, p.sequence_number, p.price, p.size, p.correction,
  l.original_time_ns, l.original_sequence_number, o.price, o.size, o.correction
FROM prints p
LEFT JOIN links l USING (ticker, time_ns, sequence_number)
LEFT JOIN prints o ON o.ticker = p.ticker AND o.time_ns = l.original_time_ns AND o.sequence_number = l.original_sequence_number
WHERE p.correction <> 0
