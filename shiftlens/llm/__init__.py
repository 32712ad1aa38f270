"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; the rest of the library does not import this package.
"""
