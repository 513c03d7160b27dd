"""Text preprocessing for LLM training: deduplication, scanning, filtering and packing.

The operators take and return DataFrames; `queries` applies them to a directory of tables.
Unless its docstring says otherwise, a document operator

- reads only `doc_id` and `text`, so other columns may have any name;
- treats null text as empty and processes each text in full, regardless of length;
- returns one row per input row, including duplicates and rows with a null ID;
- returns an empty DataFrame with the usual schema for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle the code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
