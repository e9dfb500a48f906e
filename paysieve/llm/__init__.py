"""Operators that turn a table of documents into training data for language models.

Each operator is a DataFrame-to-DataFrame function in its own module, and `queries` applies them to the standard
tables. Nothing else in the library depends on this subpackage.
"""
