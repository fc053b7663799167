"""Readers for a folder of Parquet tables and for downloaded gzip CSV files."""
