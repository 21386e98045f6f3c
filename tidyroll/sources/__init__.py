"""Readers for loaded tables, CSV files and workbooks. All preserve source row order."""
