"""Small Arrow kernels that run on executors, for the few operations with no built-in Spark expression.

They are pickled by value with the calling task, so executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
