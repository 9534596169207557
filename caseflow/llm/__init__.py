"""Operators that prepare text corpora for training language models.

Python workers need not have this package installed: its functions travel by value.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
