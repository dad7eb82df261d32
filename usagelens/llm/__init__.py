"""Operators that prepare web text for training language models.

Each module holds one operator with its own interface, and the thin query
that applies it to the ``documents`` table. Functions that run on executors
travel with their Spark job, so executors need only numpy, pyarrow and the
tokenizer libraries installed, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
