"""Prepare text corpora for language-model training, from raw pages to packed token sequences.

Each operator takes and returns DataFrames; ``jobs`` applies them to the tables in a data directory.
Nothing else in the library depends on this package.
"""
