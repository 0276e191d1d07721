"""Mirror a statistics publisher's files and report on them with Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few functions that run in Python workers are serialized with their
# tasks, and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
