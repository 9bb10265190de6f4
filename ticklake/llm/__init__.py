"""Text-corpus operators for building training data, each a Spark job over whole tables."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so the library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
