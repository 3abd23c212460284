"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Each operator reads only its documented
columns and ignores all others, regardless of name. Null text is treated as an empty string.
"""
