"""Operators that turn a web crawl into training data for language models.

Filtering and deduplication operators take a DataFrame with ``doc_id`` and ``text`` columns. The
remaining modules handle tokenization, sharding, token files and web archives. ``queries`` applies
each operator to its input table, and ``README.md`` in this directory documents them all.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
