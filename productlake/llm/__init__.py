"""Operators that turn raw text, pages, chats and vectors into training data for language models.

Nothing else in the library depends on this package. Each operator reads only the columns it specifies, so other
columns may have any name. The package is pickled by value with each task, so it need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
