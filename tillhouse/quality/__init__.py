"""Validation rules and audits that explain which rows the load retained, dropped or duplicated."""
