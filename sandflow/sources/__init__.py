"""Readers and writers: parquet tables, the flow-file tree, lists, captures."""
