"""Checkpointed Structured Streaming jobs.

Every job takes its source stream, a target table and a checkpoint folder.  The
checkpoint records source offsets (or seen files) and operator state, and sinks
write each micro-batch idempotently, so a restarted job neither loses nor repeats
records.
"""
