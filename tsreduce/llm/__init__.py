"""Jobs that turn a crawl of documents into training data for language models.

Each module holds one operator: a function of DataFrames with its own parameters, and beside it a
job of ``(spark, folder)`` that applies the operator to the ``documents`` table of a folder.
"""

import sys

from pyspark import cloudpickle

# Ship the functions of these modules to the Python workers by value, so the package need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
