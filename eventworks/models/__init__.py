"""Statistical models that estimate spec parameters and load levels from recorded events.

Spark aggregates the events into a bounded summary per group, and NumPy fits each model on the executors.
"""

import sys

from pyspark import cloudpickle

# Pickle the solvers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
