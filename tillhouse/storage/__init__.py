"""Parquet, CSV and JSON storage layouts for the tables that jobs write."""
