"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames, plus the query that applies it
to a table folder. Nothing else in the library depends on this subpackage.
"""
