"""Readers and writers: Parquet tables, the ledger text export, workbook files, CSV snapshots with a
byte-order mark, JDBC tables and queries, and the append-once anomaly history store."""
