"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or vectors:
mixing sources, language-model scores, near copies of texts and vectors, URL,
secret, licence and quality filters, repeated passages, and byte-pair encoding.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the workers by value, so that a cluster
# needs no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
