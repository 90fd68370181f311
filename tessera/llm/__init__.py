"""Preparing text corpora for language-model training: cleaning, de-duplication, encoding, packing.

Each module holds one operation. Its operator takes a DataFrame and column names; a function
of (spark, base_dir) beside it applies the operator to a stored table.
"""
