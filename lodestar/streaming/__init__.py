"""Structured Streaming jobs over a message bus.

Every job keeps a checkpoint, so a restart resumes after the last committed
batch. Sinks are idempotent: each micro-batch writes rows stamped with its
batch id, and readers resolve rows by key (or by batch for per-batch counts),
so a batch replayed after a failure changes nothing.
"""
