"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or vectors;
``jobs`` applies them to the tables under a data folder. Functions that run inside
tasks are shipped to the Python workers by value, so executors need numpy, pandas and
PyArrow (and the tokenizer library for packing), but no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
