"""Test helpers: synthetic tables, reference implementations and comparison utilities."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
