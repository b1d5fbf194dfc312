"""Preparation of text corpora for training language models.

Quality and toxicity classifiers, exact and near deduplication, benchmark
decontamination, main-text extraction from web pages, removal of personal data,
language-model scoring and sequence packing. Each operator takes and returns
DataFrames; ``jobs`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions for Python workers travel with the job, so executors need NumPy,
# PyArrow, xxhash and zstandard, but no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
