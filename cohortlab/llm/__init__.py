"""Operators that turn raw text, web pages and vectors into training data.

Each module holds one operator over Spark DataFrames; ``queries`` applies them
to a folder of tables.  The Python code that runs inside tasks is sent along
with the job, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
