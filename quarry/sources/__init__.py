"""Readers and writers: tables, text lines, delimited files, Parquet, count files, binary files."""
