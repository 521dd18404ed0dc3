"""Warehouse jobs that maintain stored tables: loads, reloads, upserts, compaction and rebuilds."""
