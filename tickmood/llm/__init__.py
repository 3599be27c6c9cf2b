"""Corpus preparation for language model training: deduplication, filtering, scoring and data layout.

Nothing else in the library depends on this subpackage. See its README.md for an overview of the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with the tasks and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
