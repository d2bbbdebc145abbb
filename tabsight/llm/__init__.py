"""Preparation of language-model training data: scoring, filtering, deduplication, formatting and packing.

Functions that run inside Spark's Python workers are shipped with each job, so
executors need numpy, pandas and pyarrow, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
