"""Operators that turn crawled pages and documents into training data for language models.

Task code is pickled by value, so executors do not need the package installed. It may use this
subpackage, but must not depend on the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
