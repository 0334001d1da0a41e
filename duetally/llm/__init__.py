"""Prepare a text corpus for training language models: extract, filter, deduplicate and pack it."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need dependencies such as numpy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
