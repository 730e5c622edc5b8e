"""Operators that turn a table of documents into training data for a language model.

Every operator takes a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, regardless of their names. Filters pass them through unchanged.
"""

from pyspark import cloudpickle

import logweir

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(logweir)
