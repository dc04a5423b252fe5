"""Text corpus preparation for language-model training: filtering, deduplication, mixing, sharding and encoding.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Positions are zero-based word
offsets, and spans are half-open: ``[start, end)``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
