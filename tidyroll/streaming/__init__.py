"""Structured Streaming jobs that incrementally update stored tables.

The jobs accept arbitrarily late data, so none uses a watermark. Their results do not depend on
micro-batch boundaries, arrival order or restarts.
"""
