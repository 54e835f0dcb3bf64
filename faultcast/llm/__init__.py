"""Operators that prepare text corpora for training language models.

Spark handles partitioning, joins and sorting; NumPy and Arrow process bounded batches within each
task. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
