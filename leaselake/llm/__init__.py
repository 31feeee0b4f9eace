"""Text corpus preprocessing for language model training.

The operators take DataFrames and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, including duplicates and rows without an ID.
- Output columns overwrite input columns of the same name. Other columns pass through unchanged.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
