"""Operators that turn crawled pages and documents into training data for language models.

Each operator reads only the columns listed in its docstring and ignores all others, regardless of their names.
Operators that filter or repeat documents preserve every input column. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
