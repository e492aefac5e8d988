"""Movie recommendation jobs for Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need this package installed.
# Code that runs in a task must import those functions by name, not access them through a module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
