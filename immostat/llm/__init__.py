"""Operators that prepare text for training: extraction, duplicates, leaks, secrets, languages, licences and mixing."""

import sys

from pyspark import cloudpickle

# functions of this package travel to the executors whole, so they need no copy of it there
cloudpickle.register_pickle_by_value(sys.modules[__name__])
