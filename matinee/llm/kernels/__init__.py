"""Executor-side kernels for the text operators, run on Arrow batches that Spark has partitioned and joined.

Kernels are pickled by value and shipped with each task, so they must not import library modules other than kernels.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
