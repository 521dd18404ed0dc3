"""tickbars: a Spark warehouse for US-equities trade prints.

Loads tick-level trades, daily ticker reference snapshots and the venue
reference feed; decides from each trade's sale conditions which price bars it
may update; and maintains one-minute and daily open/high/low/close/volume bars
with a volume-weighted average price, in batch or with Structured Streaming.

Every job is a composition of built-in DataFrame and SQL operations, so that
Catalyst plans the scans, filters, partial aggregations and shuffles.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
