"""Structured Streaming versions of the ingest jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off.  Outputs are either Spark's exactly-once file
sink or ``foreachBatch`` writes into a folder named by the batch id,
which a replayed batch simply overwrites; either way a restart neither
loses nor repeats rows.
"""
