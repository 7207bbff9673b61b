"""Structured Streaming jobs for incoming CSV downloads and the live feed.

A job's final output is independent of arrival order, batch size and number of restarts. No job sets
a watermark, because late messages must never be dropped.
"""
