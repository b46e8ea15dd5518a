"""Operators that prepare a text corpus for training language models.

Unless noted otherwise, documents are rows with an integer `doc_id` and a `text`. Null text has no
words, and empty input gives an empty result. Extra columns may have any name: reports omit them,
and operators that return the input rows pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only NumPy, PyArrow and xxhash installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
