"""Operators that turn raw documents into language-model training data.

Each module holds one operator: a general function over any table of texts,
and a thin query that applies it to the tables of a corpus folder.
"""
