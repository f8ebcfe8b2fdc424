"""Preparing text for language-model training: cleaning, deduplication, scoring and encoding.

Nothing else in the library imports this subpackage.  Each module holds one
operator that takes and returns DataFrames; ``queries`` applies every operator
to whole tables.
"""
