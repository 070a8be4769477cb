"""Operators that prepare text and vector corpora for training language models.

Nothing else in the library imports this package. Its task functions are pickled by value, so
executors need its third-party dependencies but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
