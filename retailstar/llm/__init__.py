"""Preparation of text corpora for language-model training.

Each module holds one operator: licence lookup, near-duplicate detection of
texts and vectors, packing, sharding, source mixing, language-model scoring,
chat rendering, quality rules and a quality classifier. Operators take and
return DataFrames; the functions ending in ``_report`` read the tables of a
folder and return one row per record with the operator's decisions.
"""
