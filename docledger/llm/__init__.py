"""Operators that turn a text corpus into training data for language models.

They take a documents DataFrame with an integer ``doc_id`` and a ``text`` column. Nothing else in
the library depends on this package.
"""
