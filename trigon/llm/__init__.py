"""Preparing text corpora for language-model training.

Every module holds one operator on a ``documents`` DataFrame (``doc_id``,
``text`` and any further columns) plus a job function ``(spark, folder)`` that
applies it to a whole table and returns a digest of the result.
"""
