"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame,
followed by the query that applies it to the tables of a data folder. The
operators work on documents (``doc_id``, ``text``, ``source``, ...), web pages
and conversations. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so the package need
# not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
