"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Null text is treated as an empty string, and an empty input produces an empty result.
- Each input row produces one output row, including duplicates and rows with a null ID.
- Other columns pass through. An output column overwrites an input column of the same name.
"""
