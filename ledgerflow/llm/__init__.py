"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface and, below it, the
ready-made query ``name(spark, data_dir)`` over a folder of Parquet tables.
"""
