"""Text preparation for language-model training: extraction, filtering, deduplication and mixing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
