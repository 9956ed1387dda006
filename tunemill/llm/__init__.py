"""Operators that prepare a text corpus for training language models."""

from pyspark import cloudpickle

import tunemill

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tunemill)
