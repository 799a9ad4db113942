"""Text preprocessing for LLM training: filtering, deduplication, tokenization, packing, archives and search.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
