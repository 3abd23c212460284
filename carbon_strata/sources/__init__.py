"""Readers and writers for CSV files, topics, table directories and result stores."""
