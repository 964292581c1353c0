"""Operators that prepare a text corpus for training language models."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
