"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface over DataFrames; ``jobs`` applies
them with production settings to a folder of Parquet tables.
"""
