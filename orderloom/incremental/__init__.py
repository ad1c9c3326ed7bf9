"""Merge incremental batches into stored tables without rereading the full extract."""
