"""Structured Streaming versions of the sales jobs, reading from file sources.

Corrections can arrive months after an order, so no watermark could safely evict state. State is
therefore stored in Parquet tables rather than on the executors, and every step is idempotent.
"""
