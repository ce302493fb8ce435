"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization and archiving.

The operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Words are delimited by
ASCII whitespace unless an operator documents otherwise. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the library installed. These functions must use
# `from ... import name` for anything in this package, as a reference to a whole module would not be shipped with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
