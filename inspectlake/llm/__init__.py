"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to the tables of a data folder. Nothing else in the library imports this
subpackage. Its functions are shipped to workers by value, so executors need
only the third-party libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
