"""Operators that prepare a text corpus for training language models.

*Documents* are a DataFrame with a long ``doc_id`` and a string ``text``. Unless an operator
documents otherwise, these conventions apply:

- A word is a run of characters other than space and U+0009 to U+000D.
- Null text is treated as empty. Ids may be null or duplicated, and empty input gives empty output.
- There is one output row per input row. Other columns pass through, except that an output column
  replaces an input column of the same name.
- Operators that compare documents scan their input more than once, so pass a materialized table.
  Their intermediate tables are written to ``spark.checkpoint.dir``.
"""
