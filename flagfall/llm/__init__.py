"""Operators that prepare training data for language models. See README.md in this directory for details.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
