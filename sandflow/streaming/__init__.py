"""Structured Streaming jobs over flow records and packets as they land.

Every job reads a file stream, keeps its progress in a checkpoint folder and writes
through a sink that is exactly-once across restarts: the parquet file sink (its commit
log decides which files are visible) or ``foreachBatch`` writes that replace the
folder of their batch id, so a replayed batch overwrites its own output.
"""
