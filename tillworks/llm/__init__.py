"""Text corpus preparation for language model training: filtering, deduplication, mixing and output formats.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
