"""Operators that prepare a text corpus for training a language model.

Each operator takes a DataFrame with ``doc_id`` and ``text`` columns and handles edge cases the same way:

- Null text is treated as an empty string. Text is never truncated.
- Rows with a null id are dropped because they cannot be referenced.
- Rows are deduplicated by id, keeping the one with the lexicographically greatest text.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the normal output schema.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
