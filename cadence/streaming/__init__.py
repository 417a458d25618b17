"""Structured Streaming jobs: ingest into the stores, live buffers and their fan-out.

Live views keep bounded per-key state with ``applyInPandasWithState``. Before the state
shuffle, ``mapInPandas`` keeps, per key and partition, only the rows that can still reach the
buffer, so a busy device ships at most a buffer's worth of rows per partition and micro-batch.
Each state update appends a new version of the key's buffer to a Parquet log; the current view is
the latest version per key. State lives in the query's checkpoint, so a restarted query resumes
with its buffers intact.
"""
