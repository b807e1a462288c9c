"""External data sources: Parquet exports, databases and the stock service."""
