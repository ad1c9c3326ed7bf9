"""Data quality: raw extract profiling, data loss audits and table repairs."""
