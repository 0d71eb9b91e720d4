"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. All operators follow these conventions:

- They take DataFrames and pass through any extra columns. A column that an operator adds replaces an input
  column of the same name.
- They process full texts and full tables, and their results do not depend on how the input is partitioned.
- Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy, pyarrow and xxhash installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
