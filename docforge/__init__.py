"""Turn relational tables into nested JSON documents and bulk-load them into a search index."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in tasks by value, so executors don't need docforge installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
