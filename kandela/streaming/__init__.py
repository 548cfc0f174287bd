"""Checkpointed Structured Streaming jobs.

Every job takes a streaming DataFrame (trade files or topic records), a place
to write to and its own checkpoint folder, and returns the running
``StreamingQuery``.  Each micro-batch either goes through Spark's exactly-once
file sink or is written by ``foreachBatch`` into a folder named after the batch
id, replaced on retry, so a stop and restart from the checkpoint neither loses
nor repeats a delivery.
"""
