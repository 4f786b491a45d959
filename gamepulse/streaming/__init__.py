"""Structured Streaming jobs: event dedup, live DAU and revenue, upload ingestion and re-scoring.

All jobs read a feed folder as a file stream, keep progress in a checkpoint
under the session's shared checkpoint folder, and write through ``foreachBatch``
sinks that are idempotent per batch id, so a restart after a failure neither
loses nor repeats rows. Running a job again resumes where the last run stopped.
"""
