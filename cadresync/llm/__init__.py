"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Null text is treated as empty. Operators
that add columns overwrite existing columns of the same name and pass all others through.
"""
