"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``, and read no other columns
unless documented. Extra columns can therefore have any name, including that of an output column.
"""
