"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents or pages. Tables flow
through Spark; functions that run in Python workers are pickled by value, so
executors need PySpark, numpy and pyarrow but no installed copy of this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
