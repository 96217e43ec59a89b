"""Readers and writers: parquet tables, CSV exports, workbook folders."""
