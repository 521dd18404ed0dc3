"""Column-level building blocks: code tables, eligibility rules, time buckets and text formats."""
