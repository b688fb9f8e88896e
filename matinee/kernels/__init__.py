"""NumPy kernels that run inside tasks, on Arrow batches that Spark has already partitioned and joined.

Kernels are pickled by value with the task, so executors need NumPy and PyArrow but do not need this package installed.
For that reason, kernels must not import anything from this package except other kernels.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
