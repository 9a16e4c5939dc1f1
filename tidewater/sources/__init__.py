"""Typed readers: tables, raw CSV lines, topic records, text, literal rows."""
