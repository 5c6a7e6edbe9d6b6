"""Operators that prepare large text collections for language-model training.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out); ``queries`` applies them to a folder of input tables. Nothing
else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Tasks get these functions with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
