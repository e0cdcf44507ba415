"""Structured Streaming versions of the incremental jobs.

Feeds are read as file streams; stateful steps use Spark's state store
(streaming aggregation, de-duplication with a watermark) and results are
kept in versioned tables written by ``foreachBatch``. A version is named by
the micro-batch id and computed from the previous version, so a
micro-batch replayed after a failure rewrites the same version; together
with the query checkpoint a restart neither loses nor repeats rows.
"""
