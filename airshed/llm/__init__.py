"""Corpus preparation for language-model training: filters, deduplication, scoring and packing.

Every operator takes and returns DataFrames. Nothing else in the library
imports this package.
"""
