"""Operators that preprocess a text corpus for language model training.

All operators follow the same conventions:

- Null text is treated as an empty string, and text is never truncated.
- A task holds one size-bounded slice of texts at a time, or a single text that exceeds the limit.
- An output column overwrites an input column of the same name. Other input columns have no effect.
- Duplicate rows are treated as separate records, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
