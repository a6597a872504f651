"""Operators that turn a table of documents into language-model training data.

Each module holds one operator over DataFrames; ``jobs`` applies them to a folder
of tables. Texts are always processed whole; a NULL text counts as an empty one.
"""
