"""Operators for preparing text corpora: archives, sharding, cleaning, deduplication, tokens.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them to whole tables.
"""
