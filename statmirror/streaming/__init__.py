"""Structured Streaming jobs that incrementally update stored tables.

These tables accept arbitrarily late data, so there are no watermarks. Results are independent of
micro-batch boundaries, arrival order and restarts.
"""
