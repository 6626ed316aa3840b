"""Loan-default feature preparation, model training and scoring on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the numeric kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
