"""Incremental processing of the point-of-sale feed as files land.

The feed is read with Structured Streaming's file source, one delivered
file per micro-batch in landing order.  Each micro-batch is applied by
``foreachBatch`` to stored state tables; the streaming checkpoint records
which files were applied, and every batch is staged under its batch id
before it is applied, so a restart neither skips nor repeats a file.
"""
