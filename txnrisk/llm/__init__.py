"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them
to the tables of a data folder. Words are runs of characters other than ASCII white space.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Spark's Python workers are sent whole, so that a cluster's machines don't
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
