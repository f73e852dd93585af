"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- Words are delimited by ASCII whitespace. Null text has no words.
- Columns that an operator does not reference are ignored or passed through, regardless of name.
  An output column overwrites any input column of the same name.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors do not need this
# library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
