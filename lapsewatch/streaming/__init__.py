"""Continuous and incremental versions of the report's stateful steps.

Exports that land as files are read as Structured Streaming sources; state is
kept either in Spark's checkpointed state store (streaming
aggregations) or in change tables written once per micro-batch
(``foreachBatch``), so a stopped query resumes from its checkpoint without
losing or double-applying a batch.
"""
