"""Operators that prepare a text corpus for training language models.

Each operator documents its required input columns and ignores all others. Nothing else in the
library depends on this package.
"""
