"""Turn a raw text corpus into training data for language models.

The operators take a DataFrame with `doc_id` and `text`. They process each text in full, treat null
text as empty, and ignore all other columns regardless of their names.
"""
