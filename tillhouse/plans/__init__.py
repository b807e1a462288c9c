"""The daily load: ingest sources into bronze, refine them into silver and publish gold."""
