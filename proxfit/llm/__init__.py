"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames. ``proxfit.llm.jobs`` applies
them to the tables of a folder. Nothing else in ``proxfit`` imports this subpackage.
"""
