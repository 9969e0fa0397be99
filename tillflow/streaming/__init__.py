"""Structured Streaming jobs over the raw feed.

The feed is read as a file stream of Parquet files. Jobs that must apply
"first arrival wins" across batches keep that state in the warehouse tables
themselves and write through foreachBatch with idempotent steps, so a batch
replayed after a restart changes nothing; the checkpoint records which files
were consumed. The live totals job keeps its state in Spark's state store.
"""
