"""Operators that prepare text corpora for training language models.

Unless documented otherwise, operators read the `doc_id` (integer) and `text` columns, treat null
text as empty, and return an empty result for empty input. Reporting operators return `doc_id` and
their own output columns; filtering operators return the selected rows unchanged. In both cases,
other input columns may have any name. See README.md in this folder for examples.
"""
