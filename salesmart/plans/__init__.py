"""Warehouse plans: silver tables, star schema, analytics, quality checks,
incremental loads and the end-to-end pipeline."""
