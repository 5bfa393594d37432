"""Composable DataFrame operators: alignment of sources, rate lookups, aggregations, order-dependent
lookups and exact order statistics, each built from grouped, joined and windowed Spark operations."""
