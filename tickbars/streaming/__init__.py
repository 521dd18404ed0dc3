"""Structured Streaming jobs that keep stored trades, tickers and bars current as files arrive."""
