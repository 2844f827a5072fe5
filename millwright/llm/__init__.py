"""Prepare text for language-model training: extraction, filtering, deduplication, scoring, encoding and packing.

Nothing else in the library depends on this package. Its operators take DataFrames and read only the columns they need,
so extra input columns never collide with internal ones. Null text is always treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
