"""Structured Streaming jobs. Each can be stopped and restarted at any time without data loss or duplicates.

Every ``start_*`` function returns the running query. By default it processes the available data and stops; with
``every="1 minute"`` it keeps running at that trigger interval.
"""
