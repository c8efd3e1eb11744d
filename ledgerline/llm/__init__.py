"""Training-data operators: deduplication, filtering, mixing and sharding of documents.

Each module holds one operator as a function from DataFrame to DataFrame.
``jobs`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks are shipped by value, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
