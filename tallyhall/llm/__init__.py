"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to DataFrames, and a
short query that applies it to the tables of a folder.
"""
