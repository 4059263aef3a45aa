"""Operators that clean, describe and encode text collections for model training.

Their functions travel to the executors with each job, so executors need the
Python libraries only, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
