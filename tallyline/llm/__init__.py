"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to tables in
a folder.  Nothing else in the library depends on this subpackage.
"""
