"""Operators that prepare text and vectors for training language models.

Each module holds one operator as plain functions of DataFrames; ``jobs``
runs them over the tables of an input folder.
"""
