"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface and, beside it, the query that applies it to
the stored tables. No other part of the library imports this package.
"""
