"""Readers for Parquet tables, CSV files and workbooks."""
