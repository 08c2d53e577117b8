"""Operators that turn a text corpus into training data for language models.

Each module holds one operator over DataFrames. ``queries`` applies them to a
folder of corpus tables (``documents``, ``benchmark``, ``labels``,
``conversations`` and ``embeddings``). Nothing outside this subpackage imports it.
"""
