"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library depends on this package. Its task functions are pickled by value, so
executors need NumPy and PyArrow (and `tokenizers` to write token files) but do not need this
library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
