"""Preparing text and vectors for language-model training, on Spark.

Each module holds one operator with a general interface (any id, text or
vector column); ``jobs`` applies them to a folder of Parquet tables.  Inputs
may have further columns of any name: operators read only the columns they are
given.
"""
