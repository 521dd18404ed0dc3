-- Venue names of each valid trade's exchange and reporting facility.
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
SELECT ticker, time_ns, sequence_number, exchange, MAP {1::TINYINT: 'NYSE American, LLC', 2::TINYINT: 'Nasdaq OMX BX, Inc.', 3::TINYINT: 'NYSE National, Inc.', 4::TINYINT: 'FINRA Alternative Display Facility', 5::TINYINT: 'Unlisted Trading Privileges', 6::TINYINT: 'International Securities Exchange, LLC - Stocks', 7::TINYINT: 'Cboe EDGA', 8::TINYINT: 'Cboe EDGX', 9::TINYINT: 'NYSE Chicago, Inc.', 10::TINYINT: 'New York Stock Exchange', 11::TINYINT: 'NYSE Arca, Inc.', 12::TINYINT: 'Nasdaq', 13::TINYINT: 'Consolidated Tape Association', 14::TINYINT: 'Long-Term Stock Exchange', 15::TINYINT: 'Investors Exchange', 16::TINYINT: 'Cboe Stock Exchange', 17::TINYINT: 'Nasdaq Philadelphia Exchange LLC', 18::TINYINT: 'Cboe BYX', 19::TINYINT: 'Cboe BZX', 20::TINYINT: 'MIAX Pearl', 21::TINYINT: 'Members Exchange', 62::TINYINT: 'OTC Equity Security'}[exchange] AS exchange_label,
    trf, CASE WHEN trf IS NULL THEN NULL ELSE MAP {1::TINYINT: 'NYSE American, LLC', 2::TINYINT: 'Nasdaq OMX BX, Inc.', 3::TINYINT: 'NYSE National, Inc.', 4::TINYINT: 'FINRA Alternative Display Facility', 5::TINYINT: 'Unlisted Trading Privileges', 6::TINYINT: 'International Securities Exchange, LLC - Stocks', 7::TINYINT: 'Cboe EDGA', 8::TINYINT: 'Cboe EDGX', 9::TINYINT: 'NYSE Chicago, Inc.', 10::TINYINT: 'New York Stock Exchange', 11::TINYINT: 'NYSE Arca, Inc.', 12::TINYINT: 'Nasdaq', 13::TINYINT: 'Consolidated Tape Association', 14::TINYINT: 'Long-Term Stock Exchange', 15::TINYINT: 'Investors Exchange', 16::TINYINT: 'Cboe Stock Exchange', 17::TINYINT: 'Nasdaq Philadelphia Exchange LLC', 18::TINYINT: 'Cboe BYX', 19::TINYINT: 'Cboe BZX', 20::TINYINT: 'MIAX Pearl', 21::TINYINT: 'Members Exchange', 62::TINYINT: 'OTC Equity Security'}[trf] END AS trf_label
FROM valid
