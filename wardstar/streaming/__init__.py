"""Structured Streaming jobs for incoming extracts and the live change feed.

No job sets a watermark, because changes must be processed however late they arrive. All jobs
resume from their checkpoint on restart, and none depends on arrival order or batch boundaries.
"""
