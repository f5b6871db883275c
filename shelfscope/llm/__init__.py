"""Preparation of text for language-model training, from filtering to packed sequences.

Each module holds one operator: a function over DataFrames with its own parameters, and a
``(spark, path)`` job that runs it over a folder of tables.
"""
