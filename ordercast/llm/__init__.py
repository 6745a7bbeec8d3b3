"""Text corpus preprocessing for language model training.

Operators take and return DataFrames; ``queries`` applies them to the tables in a data directory.
This package uses the library's shared helpers, and nothing else in the library depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
