"""Load, route and enrich data with PySpark, and analyze the resulting job logs and metrics."""

import sys

from pyspark import cloudpickle

# Pickle executor-side Python helpers by value, so this package does not have to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
