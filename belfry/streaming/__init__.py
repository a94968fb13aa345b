"""Structured Streaming jobs that incrementally update tables as files arrive.

Source records can be duplicated, weeks late or out of order, and none may be lost as a result.
Without a watermark Spark's state store could never evict anything, so each job persists its state
in tables instead. Each micro-batch is reduced first and then merged idempotently, so a job can stop
at any point and resume from its checkpoint.
"""
