"""Prepare text for training language models: extract, filter, deduplicate, decontaminate and tokenize."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
