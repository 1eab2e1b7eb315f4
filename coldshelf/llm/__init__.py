"""Operators that turn archived text into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns. Nothing else in coldshelf depends on them.
"""
