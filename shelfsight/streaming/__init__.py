"""Structured Streaming jobs: validation, daily revenue, upserts and scoring.

Every stream keeps its progress in a checkpoint folder and writes through an
exactly-once sink (the file sink, or ``foreachBatch`` with an idempotent
write), so a stop and restart resumes without loss or repeats.
"""
