"""Structured Streaming jobs that keep store tables up to date.

Posts can arrive weeks late and must not be dropped, so these jobs use no watermarks. Without a watermark,
Spark's operator state would grow without bound, so the jobs keep their state in store tables instead.
Each micro-batch reads only the key or time range that it affects.
"""
