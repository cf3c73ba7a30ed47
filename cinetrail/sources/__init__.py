"""Readers and writers: Parquet tables, CSV renderings, text files and snapshots."""
