"""Customer segmentation by recency, frequency and monetary value within product categories."""

import sys

from pyspark import cloudpickle

from aislerank.settings import Settings
from aislerank.sinks.keyed import read_table
from aislerank.sources.warehouse import Warehouse

# Pickle the few executor-side functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Settings", "Warehouse", "read_table"]
