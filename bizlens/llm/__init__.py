"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes DataFrames and returns a DataFrame; ``queries`` applies
them to a folder of raw tables. Nothing else in the library imports this package.
"""
