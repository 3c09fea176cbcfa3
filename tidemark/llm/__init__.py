"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package.  ``jobs`` holds the
ready-made jobs ``(spark, folder) -> DataFrame`` over the corpus tables.
"""
