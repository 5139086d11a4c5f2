"""Marketplace analytics on Spark: reports, marts, review and delivery models, page extraction."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package by value so that the few Python helpers used in tasks are shipped with the job
# and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
