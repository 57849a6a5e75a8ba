"""Preparation of text corpora for training language models, on Spark.

Each module holds one operator and the query that applies it to a dataset
folder: quality scoring, packing, language identification, language-model
scoring, URL filtering, nearest-neighbour search, benchmark decontamination,
transcript parsing, near-duplicate joins, secret detection, source mixing, shared
conversation starts and hard negatives.

Functions that run inside Spark's Python workers are pickled by value, so the
workers need only numpy, pyarrow and the tokenizer or matching library that an
operator names, not this library.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
