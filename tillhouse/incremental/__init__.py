"""Warehouse tables maintained by incremental merges instead of full rebuilds."""
