"""Operators that turn a raw text corpus into training data.

Every operator takes and returns Spark DataFrames. ``jobs`` applies them to the
``documents``, ``labels`` and ``embeddings`` tables of a folder.
"""
