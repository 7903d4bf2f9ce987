"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function over DataFrames with its
parameters, and a job function of ``(spark, tables_dir)`` that applies it to
the stored tables.
"""
