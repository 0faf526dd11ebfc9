"""Structured Streaming jobs that watch a directory and update tables as files arrive.

Each ``start_*`` function returns a running query, which can be stopped at any time and restarted
with the same arguments without losing or duplicating data.
"""
