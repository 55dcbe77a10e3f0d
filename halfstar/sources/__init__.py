"""Readers for raw exports and Parquet tables, and atomic output writers."""
