"""Operators that prepare text corpora for language-model training.

Every operator is a function from DataFrames to a DataFrame. Functions that
run inside Python workers are sent there by value, so that executors need not
have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
