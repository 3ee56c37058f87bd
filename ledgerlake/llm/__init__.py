"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to executors with their code, so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
