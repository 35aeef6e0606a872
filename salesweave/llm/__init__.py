"""Operators that turn a corpus of documents into training data for language models.

A documents table has an integer ``doc_id`` column and a ``text`` column. Both are nullable, and
duplicate rows are allowed. Columns added by an operator replace existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
