"""DataFrame-to-DataFrame operators: validation, bars, exports, lookups and reports."""
