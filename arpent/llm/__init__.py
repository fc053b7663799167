"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, a null or duplicate ``doc_id`` is passed through, empty
input gives empty output, and an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
