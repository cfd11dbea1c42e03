"""Spark jobs for item lists, bulk CSV, meter readings, load forecasts, comments and motion data."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers that run inside tasks are serialised with them, and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
