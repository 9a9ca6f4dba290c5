"""Structured Streaming versions of the reconciliation jobs.

Export rows arrive as unbounded streams in any order and batches.  Each
micro-batch is appended to an arrival table partitioned by key bucket and
batch id (idempotent when a batch is replayed after a restart), and the
reports are recomputed only for the buckets the batch touched, then written
back with dynamic partition overwrite.  Aggregate-only jobs use Spark's
checkpointed streaming aggregation and upsert each update into a table.
"""
