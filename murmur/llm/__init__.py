"""Operators for preparing text corpora for language-model training.

Each module is one operator on DataFrames; ``jobs`` applies them to the tables of a data folder.
"""
