"""Continuous ingestion with Structured Streaming.

Sources are folders where new files land; progress lives in a checkpoint
folder, so a stopped query resumes where it left off and a replayed
micro-batch writes the same rows again.
"""

from tidemark.streaming.extract import start_raw_stream
from tidemark.streaming.monitor import hourly_change_counts, start_hourly_counts
from tidemark.streaming.upsert import start_staging_stream

__all__ = ["hourly_change_counts", "start_hourly_counts", "start_raw_stream", "start_staging_stream"]
