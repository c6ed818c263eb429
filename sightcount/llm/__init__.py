"""Prepare text corpora for training: classify, deduplicate, decontaminate, search and mix.

Each operator is a module that exposes a DataFrame transformation. ``queries`` applies them to the
corpus tables, and ``kernels`` contains the array routines that run on the executors.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
