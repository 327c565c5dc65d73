"""Readers and writers for tables, workbooks, statements and shared scratch storage."""
