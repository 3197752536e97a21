"""Structured Streaming versions of the ingest and the running reports.

Sources are folders of access-log Parquet files that the collector keeps
adding to. Every query keeps its progress in a checkpoint folder, so a
restarted query resumes where it stopped without losing or repeating output.
"""
