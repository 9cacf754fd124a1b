"""Operators for preparing text corpora for language-model training.

Each module holds one operator as functions on DataFrames, and next to it the job
that applies it to a whole table under ``data_dir``. The functions that run inside
Python workers are pickled by value, so executors need numpy, pyarrow and the
tokenizer libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
