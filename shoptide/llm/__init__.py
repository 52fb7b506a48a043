"""Operators that prepare text for training language models.

Nothing else in the library depends on this package. Its functions are pickled by value and shipped
with each task, so executors need numpy and pyarrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
