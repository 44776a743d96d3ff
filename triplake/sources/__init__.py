"""Readers: Parquet tables, CSV variants, raw CSV lines and URL fetching."""
