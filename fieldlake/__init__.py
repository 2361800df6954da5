"""Spark jobs that load, reshape, enrich and publish environmental research data."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers that run inside tasks by value, so executors need
# PySpark's own dependencies and PyYAML but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
