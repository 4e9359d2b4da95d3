"""Corpus preparation for language model training: filtering, deduplication and packing.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
