"""Skyledger: a lakehouse for airline on-time data, written as PySpark jobs.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and
writers, ``plans`` batch jobs and ``streaming`` streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so helpers used in Python tasks ship with the task and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
