"""Corpus preparation for language-model training: tokenising, scoring, deduplication, packing and archives.

Every module holds one operator.  Operators take DataFrames and keep whole
texts; the function at the end of each module that takes ``(spark, data_dir)``
applies it to the whole stored table and returns one row per input row.
"""
