"""Operators that turn a raw corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* Rows with a null ``doc_id`` cannot be referenced and are dropped. Null text is treated as an empty
  string, and invalid UTF-8 bytes are replaced with U+FFFD.
* Texts are never truncated. An empty corpus produces an empty result.
* Additional columns are ignored, regardless of their names.
"""
