"""Operators that turn a raw text corpus into training data for language models.

This subpackage uses the library's shared helpers, but no other part of the library imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
