"""Structured Streaming jobs that keep stored tables up to date.

Revised readings can arrive months late and must still be applied, so these jobs cannot use a
watermark. They keep history in Parquet rather than in the state store, and each micro-batch
recomputes only the affected station days, reading only the history partitions that contain them.
"""
