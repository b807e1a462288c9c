"""Prepare text for language-model training: filter, deduplicate, redact, tokenize and pack it.

Document operators read the `doc_id` and `text` columns and ignore all others, regardless of
name. Null text is treated as an empty string, and empty input produces empty output. See
README.md in this directory for an overview.
"""
