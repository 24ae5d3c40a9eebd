"""Structured Streaming jobs whose results do not depend on arrival order, batching or restarts.

These jobs set no watermark, because late data must still be processed and IDs must never be evicted from state.
State is keyed by ID and distributed across the cluster; `session.RECOMMENDED_SETTINGS` stores it on disk.
"""
