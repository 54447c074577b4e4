"""Readers for Parquet tables, CSV exports, workbooks and batches of incoming files."""
