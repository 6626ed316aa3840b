"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with the columns `doc_id` and `text` (or `vec_id` and `embedding`). Nothing
else in the library depends on this package.
"""
