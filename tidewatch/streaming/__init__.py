"""Structured Streaming forms of the incremental jobs.

Every stream is checkpointed under a folder the caller names (on a cluster, one
below ``spark.checkpoint.dir``), so a stopped query resumes where it left off.
Per-key state (current CDC rows, hourly counts, suppression, open incidents)
lives in Spark's checkpointed state store; sinks write each micro-batch's
updates to a folder named by the batch id, so a replayed batch overwrites its
own output and replays neither lose nor repeat rows.
"""
