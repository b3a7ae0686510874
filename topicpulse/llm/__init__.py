"""Prepare text corpora for language model training: scan, filter, deduplicate, mix and encode.

Operators take a DataFrame with an integer `doc_id` and a `text` column. They select columns by
name and isolate their intermediate columns, so extra input columns cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
