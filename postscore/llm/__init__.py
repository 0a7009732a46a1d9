"""Operators that prepare text corpora for training language models.

Each module holds one operator on plain DataFrames; ``queries`` applies them to landed tables.
"""
