"""Structured Streaming jobs that update tables as exports, order lines and stock counts arrive.

Corrections to orders and counts arrive days late and must not be dropped, so no job has a watermark.
"""
