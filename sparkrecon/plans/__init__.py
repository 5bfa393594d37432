"""The reconciliation checks and reports as DataFrame plans: monthly native, company (millions of
rials) and USD checks, history reports, freshness, messages, the daily run, data quality, ingest and
drill-down."""
