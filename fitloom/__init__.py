"""Spark data processing jobs for machine learning experiments.

``plans`` contains the batch jobs and ``streaming`` the incremental ones. ``operators`` and ``functions`` contain
algorithms shared across jobs, and ``sources`` describes the input data.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle this package by value so that executors can run its helpers without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
