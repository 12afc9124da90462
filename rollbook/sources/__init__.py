"""Readers for tables, extracts, workbooks and whole files."""
