"""Python kernels that run on executors for time series fitting and file unpacking.

The package is pickled by value with each task, so executors need NumPy and PyArrow but do not need
this library installed. Its modules must therefore not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
