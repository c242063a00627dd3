"""Structured Streaming queries that incrementally update tables as responses and reviews arrive.

The queries use no watermarks, because late reviews must always be counted. Writes are idempotent, so a micro-batch
replayed after a restart causes no data loss or duplicates. Each query runs until all available input is processed,
or continuously if given a trigger ``interval``.
"""
