"""Supply-chain analytics on Spark: validated loads, text embeddings, vector search and graphs."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy UDFs by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
