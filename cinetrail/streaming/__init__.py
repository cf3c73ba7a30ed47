"""Structured Streaming jobs over rating events, with durable progress.

Every stream writes through ``foreachBatch`` into folders keyed by the batch
id and reads only earlier batches, so replaying a batch after a failure
rewrites exactly what it wrote before: each row counts exactly once.
"""
