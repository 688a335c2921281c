"""Operators that prepare text corpora for training language models:
duplicate removal, filtering, tokenising, packing, archives and scoring.

Nothing outside this package imports it.
"""
