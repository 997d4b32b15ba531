"""Operators for preparing language model training data at cluster scale.

Each module holds one operator: a general function over DataFrames and a thin job of
``(spark, folder)`` that applies it to the whole of one table.
"""
