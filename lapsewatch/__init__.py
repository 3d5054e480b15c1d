"""Customer churn prediction and retention recommendations as Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few NumPy helpers that run on executors are serialized with each task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
