"""Operators that prepare text corpora for training language models.

Each module holds one operator as a DataFrame → DataFrame function; ``jobs`` applies them to
stored tables. Nothing else in the library imports this subpackage.
"""
