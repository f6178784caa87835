"""Readers and writers: Parquet tables, transaction text files, pattern text files."""
