"""Operators for preparing training data: search, near-duplicates, language,
tokens, filters, sharding and mixing. Each module holds one operator that
takes and returns DataFrames; ``queries`` applies them to whole tables."""
