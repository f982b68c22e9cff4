"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame of *documents* with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- There is one output row per input row, even with duplicate rows or a null or non-unique ``doc_id``.
- Ties between documents are broken by ascending ``doc_id``, nulls last.
- Empty input produces an empty result with the usual schema.
- Operators that *add* columns overwrite existing columns of the same name and preserve the rest. Operators that
  *report* return only their documented columns. Operators that *drop* documents preserve the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
