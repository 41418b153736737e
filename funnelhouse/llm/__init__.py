"""Operators that prepare training data for language models. Nothing else in the library depends on them.

Documents are DataFrames with a 64-bit ``doc_id`` and a ``text`` column. Each operator documents how it handles
nulls, empty strings and duplicate rows. Empty input produces empty output, and extra columns are ignored or passed
through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
