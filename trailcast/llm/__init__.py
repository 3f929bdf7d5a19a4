"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operation with a general function on DataFrames and the
job that applies it to the ``documents`` table of a folder.
"""
