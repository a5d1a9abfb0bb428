"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames; ``queries`` runs them on a directory of tables.
Unless documented otherwise, operators read the ``doc_id`` and ``text`` columns and handle edge cases as follows:

* Each input row produces one output row. IDs are passed through, so they may be null or duplicated.
* Null text is treated as an empty string, and long text is never truncated.
* Empty input produces an empty result with the usual schema.
* Extra columns have no effect, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
