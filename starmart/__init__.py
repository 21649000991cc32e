"""A star-schema warehouse of first-name counts on Spark: landing, loads, checks and analyses."""

import sys

from pyspark import cloudpickle

# Pickle Python worker helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
