"""Operators that turn raw text into training data for language models.

Input documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. This package is pickled by
value and shipped with each task, so only its third-party dependencies need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
