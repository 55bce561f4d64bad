"""Shelfrank builds product recommendations from a shop's ratings using Spark."""

import sys

from pyspark import cloudpickle

# Pickle the numpy helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
