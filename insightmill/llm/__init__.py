"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes documents with an integer `doc_id` and a `text` column,
treats null text as empty, ignores all other columns, and returns an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
