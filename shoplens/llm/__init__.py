"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator over a DataFrame of documents; ``jobs`` applies
them to the tables of a source folder.
"""
