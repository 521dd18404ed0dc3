-- How many valid trades carry each condition code, with its label and exclusion sets.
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
SELECT code::SMALLINT AS code, MAP {1::SMALLINT: 'Acquisition', 2::SMALLINT: 'Average Price Trade', 3::SMALLINT: 'Automatic Execution', 4::SMALLINT: 'Bunched Trade', 5::SMALLINT: 'Bunched Sold Trade', 6::SMALLINT: 'CAP Election', 7::SMALLINT: 'Cash Sale', 8::SMALLINT: 'Closing Prints', 9::SMALLINT: 'Cross Trade', 10::SMALLINT: 'Derivatively Priced', 11::SMALLINT: 'Distribution', 12::SMALLINT: 'Form T/Extended Hours', 13::SMALLINT: 'Extended Hours (Sold Out Of Sequence)', 14::SMALLINT: 'Intermarket Sweep', 15::SMALLINT: 'Market Center Official Close', 16::SMALLINT: 'Market Center Official Open', 17::SMALLINT: 'Market Center Opening Trade', 18::SMALLINT: 'Market Center Reopening Trade', 19::SMALLINT: 'Market Center Closing Trade', 20::SMALLINT: 'Next Day', 21::SMALLINT: 'Price Variation Trade', 22::SMALLINT: 'Prior Reference Price', 23::SMALLINT: 'Rule 155 Trade (AMEX)', 24::SMALLINT: 'Rule 127 (NYSE Only)', 25::SMALLINT: 'Opening Prints', 27::SMALLINT: 'Stopped Stock (Regular Trade)', 28::SMALLINT: 'Re-Opening Prints', 29::SMALLINT: 'Seller', 30::SMALLINT: 'Sold Last', 31::SMALLINT: 'Sold Last and Stopped Stock', 32::SMALLINT: 'Sold (Out Of Sequence)', 33::SMALLINT: 'Sold (Out of Sequence) and Stopped Stock', 34::SMALLINT: 'Split Trade', 35::SMALLINT: 'Stock Option', 36::SMALLINT: 'Yellow Flag Regular Trade', 37::SMALLINT: 'Odd Lot Trade', 38::SMALLINT: 'Corrected Consolidated Close (per listing market)', 41::SMALLINT: 'Trade Thru Exempt', 52::SMALLINT: 'Contingent Trade', 53::SMALLINT: 'Qualified Contingent Trade', 55::SMALLINT: 'Opening Reopening Trade Detail', 57::SMALLINT: 'Short Sale Restriction Activated', 58::SMALLINT: 'Short Sale Restriction Continued', 59::SMALLINT: 'Short Sale Restriction Deactivated', 60::SMALLINT: 'Short Sale Restriction In Effect', 62::SMALLINT: 'Financial Status - Bankrupt', 63::SMALLINT: 'Financial Status - Deficient', 64::SMALLINT: 'Financial Status - Delinquent', 65::SMALLINT: 'Financial Status - Bankrupt and Deficient', 66::SMALLINT: 'Financial Status - Bankrupt and Delinquent', 67::SMALLINT: 'Financial Status - Deficient and Delinquent', 68::SMALLINT: 'Financial Status - Deficient, Delinquent, and Bankrupt', 69::SMALLINT: 'Financial Status - Liquidation', 70::SMALLINT: 'Financial Status - Creations Suspended', 71::SMALLINT: 'Financial Status - Redemptions Suspended'}[code::SMALLINT] AS label, count(*)::BIGINT AS rows,
    list_contains([10, 15, 16, 17, 18, 19, 21, 22, 23, 24, 29, 30, 33, 38, 40, 46, 52, 53]::SMALLINT[], code::SMALLINT) AS in_intraday_exclusions,
    list_contains([2, 7, 15, 16, 20, 21, 29, 37, 52, 53]::SMALLINT[], code::SMALLINT) AS in_price_exclusions,
    list_contains([15, 16, 38]::SMALLINT[], code::SMALLINT) AS in_volume_exclusions
FROM (SELECT unnest(list_distinct(conditions)) AS code FROM valid)
GROUP BY code
