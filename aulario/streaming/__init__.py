"""Structured Streaming jobs that incrementally update stored tables.

Rows may arrive arbitrarily late and more than once, so no job sets a watermark or drops late data.
"""
