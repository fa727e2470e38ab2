"""Structured Streaming forms of the jobs.

Every query is checkpointed, so a restart resumes from the last committed
micro-batch, and every ``foreachBatch`` write goes to a folder named after its
batch id in overwrite mode, so a retried batch replaces its own output instead
of appending it twice. State that must outlive a batch (newest event time,
recently seen readings, per-place snapshots, trailing frames) is stored as
small tables keyed by batch id next to the outputs; a batch reads the state
committed by the batch before it.
"""
