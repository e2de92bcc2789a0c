"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs`` wires them to a
``documents`` table. Nothing else in the library imports this package.
"""
