"""Operators that prepare text corpora for training language models.

Operators take and return DataFrames. Documents have an integer `doc_id` and a `text` column; other
columns are ignored unless an operator states that it passes them through. Nothing else in the library
depends on this package.
"""
