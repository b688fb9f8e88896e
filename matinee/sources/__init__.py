"""Data sources, sinks and storage formats for tables, files and key-value records."""
