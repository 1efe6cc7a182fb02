"""Incremental, restartable jobs on Structured Streaming.

Sources are file streams with declared schemas; results are merged into
Parquet tables by ``foreachBatch``. Progress lives in the stream's checkpoint
folder, and every batch merge is idempotent, so a restarted stream that
replays its last uncommitted batch neither loses nor duplicates rows.
"""
