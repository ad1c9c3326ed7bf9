"""The sales job: cleaning rules, table definitions and source-to-storage pipelines."""
