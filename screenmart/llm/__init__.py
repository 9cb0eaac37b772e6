"""Prepare training data from a text corpus: filtering, deduplication, mixing, tokenisation and packing.

All operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Null text is treated as an empty string. Texts are never truncated.
- Ids should be unique, but this is not required. Null is a valid id, and rows that share an id are distinguished
  by their text. Each operator documents how it handles duplicate rows.
- Other columns are ignored and may have any name. Operators that return documents pass them through unchanged.
- Empty input produces empty output.
"""
