-- Every eligibility flag of every valid trade.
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
SELECT ticker, time_ns, sequence_number,
    (correction = 0 AND price != 0 AND size != 0 AND NOT list_has_any(conditions, [10, 15, 16, 17, 18, 19, 21, 22, 23, 24, 29, 30, 33, 38, 40, 46, 52, 53]::SMALLINT[])) AS update_intraday,
    (NOT list_has_any(conditions, [12]::SMALLINT[]) AND (correction = 0 AND price != 0 AND size != 0 AND NOT list_has_any(conditions, [10, 15, 16, 17, 18, 19, 21, 22, 23, 24, 29, 30, 33, 38, 40, 46, 52, 53]::SMALLINT[]))) AS update_day,
    NOT list_has_any(conditions, [2, 7, 15, 16, 20, 21, 29, 37, 52, 53]::SMALLINT[]) AS price_eligible,
    NOT list_has_any(conditions, [2, 7, 15, 16, 20, 21, 29, 37, 52, 53]::SMALLINT[]) AS update_high_low,
    NOT list_has_any(conditions, [2, 7, 15, 16, 20, 21, 29, 37, 52, 53]::SMALLINT[]) AS update_last,
    NOT list_has_any(conditions, [15, 16, 38]::SMALLINT[]) AS update_volume
FROM valid
