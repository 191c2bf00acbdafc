"""Structured Streaming jobs that incrementally update stored results as new input arrives.

Each job processes the available input, checkpoints its progress in ``output`` and returns. Rerun
it with the same ``output`` to resume, or pass ``poll_seconds`` to keep it running.

Amendments can arrive years late, so there is no watermark and state is never evicted. State is
therefore stored on disk rather than in memory. Writes are keyed by micro-batch ID, so replaying a
batch after a restart is idempotent.
"""
