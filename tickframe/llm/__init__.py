"""Operators that prepare text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with
its own column names as parameters. ``tokens`` and ``staging`` are helpers.
"""
