"""Structured Streaming jobs.

Each call processes the available data and stops; the next call resumes from the checkpoint.
Checkpoints are stored alongside the output, and replaying a batch after a failure is idempotent.
"""
