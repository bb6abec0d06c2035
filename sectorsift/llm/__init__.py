"""Operators that prepare a corpus for training language models.

They take DataFrames of documents with at least the columns ``doc_id`` (an integer) and
``text``. Output columns overwrite input columns of the same name. Nothing else in the library
depends on this package.
"""
