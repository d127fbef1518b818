"""Operators that prepare text corpora for language-model training.

Documents are rows with an integer `doc_id` and a `text` column. Operators that add result columns to their input
overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
