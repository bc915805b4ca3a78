"""Operators that turn a text corpus into training data: filtering, deduplication, tokenization, packing and search.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Every operator follows three rules, with
operator-specific behavior described in its own docstring:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Other columns may have any name and contain nulls. Operators that return documents pass them through, overwriting
  only those that share a name with an output column. Operators that return a report ignore them.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
