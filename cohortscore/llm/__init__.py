"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and reads only the specified columns, so other columns
may have any name. Reused intermediate results are materialised under
``spark.checkpoint.dir``, so jobs can recover from executor loss. The rest of the library does not
depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
