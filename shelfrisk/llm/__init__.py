"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, operators take a DataFrame with an integer `doc_id` and a `text` column.
Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
