"""Operators that turn a crawl into training data: extraction, filtering, deduplication and mixing.

All operators handle edge cases consistently:

* They return one row per input row, with the input columns plus their own output columns. An input
  column with the same name as an output column is overwritten; all others pass through unchanged.
* Null text is treated as an empty string, and texts are always processed in full.
* Rows with a null id are never compared with other rows, so they never count as duplicates.
* Rows with the same id and content all receive the same result.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only NumPy, pandas and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
