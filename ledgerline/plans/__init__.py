"""The bank's datasets, one module per domain.

Each dataset is available two ways: a pure function over DataFrames (for
composing jobs) and a function of ``(spark, root)`` that reads the landing
tables stored under ``root`` and returns the dataset as a DataFrame.
"""
