"""Text corpus preprocessing for language model training. See ``README.md`` in this directory."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
