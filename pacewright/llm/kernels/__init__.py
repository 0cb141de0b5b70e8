"""The array code that runs inside tasks, on a few megabytes of text at a time.

The package is sent along with each task, so executors need no installed copy of this library. Its
modules must therefore import nothing from outside the package but third-party libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
