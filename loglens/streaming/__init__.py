"""Structured Streaming jobs over line and log streams.

Streams are processed in micro-batches.  Per-batch results are computed with
the same batch operators as the batch jobs, inside ``foreachBatch``, and
committed once per micro-batch (:mod:`loglens.streaming.commits`): a
micro-batch replayed after a failure writes nothing if it had committed and a
fresh attempt otherwise, so a restart from the checkpoint neither loses nor
duplicates a batch, and no earlier output is removed.
"""
