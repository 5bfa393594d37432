"""Structured Streaming jobs: the monthly check and running totals kept current from invoice line
streams, upstream job freshness from the job log, and an idempotent upsert of invoice lines."""
