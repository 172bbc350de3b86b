"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and a thin job
``(spark, data_dir) -> DataFrame`` that applies it to a whole input table.
"""
