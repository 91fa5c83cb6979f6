"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this package. Every operator takes and
returns DataFrames; :mod:`flowtide.llm.queries` applies each to a folder of
Parquet tables.
"""
