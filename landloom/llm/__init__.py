"""Operators that prepare a text corpus for training a language model.

Inputs are DataFrames of documents with a long ``doc_id``, a ``text`` and, where documented,
``lang`` or ``source``. Scoring operators read only those columns and return a separate narrow
table, so other input columns cannot collide with result columns. The functions that apply those
results preserve all input columns. A *word* is a run of characters delimited by ASCII whitespace.
"""
