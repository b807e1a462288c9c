"""Structured Streaming versions of the batch load and its reports.

Duplicate and late rows can arrive after any delay, so no watermark could safely evict state. The
jobs therefore keep their state in Parquet tables instead of executor state stores, and write each
micro-batch idempotently so that it is safe to replay.
"""
