"""Structured Streaming jobs that maintain stored tables with exactly-once semantics across restarts.

No job sets a watermark, because late data must be processed regardless of its delay.
"""
