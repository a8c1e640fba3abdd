"""Streaming jobs that incrementally update tables and graphs as files arrive.

Rows can arrive months late and must not be dropped, so no watermark could ever expire Spark's streaming
state. These jobs therefore keep their state in partitioned Parquet tables instead of the state store, and
each micro-batch reads only the affected partitions. Micro-batches are idempotent, which together with
checkpointing ensures that a restarted job neither loses nor duplicates data.
"""
