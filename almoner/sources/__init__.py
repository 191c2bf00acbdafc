"""Readers and writers: Parquet tables, JSON indexes, XML returns and CSV files."""
