"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a table of documents or pages; ``jobs``
applies them to the tables of an input folder.  Functions that run in Python
workers are shipped by value, so executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
