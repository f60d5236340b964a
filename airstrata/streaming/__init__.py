"""Structured Streaming jobs that update tables incrementally.

Each ``start_*`` function takes a streaming DataFrame and returns the running query.
Without an ``interval``, the query processes all available data and stops. When restarted
on the same warehouse, it resumes from its checkpoint. No job uses a watermark, because
a resent file can correct readings of any age.
"""
