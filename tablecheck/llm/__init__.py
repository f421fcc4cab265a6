"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; the ready-made jobs over a folder of
tables are in ``jobs``. Nothing else in the library imports this package.
"""
