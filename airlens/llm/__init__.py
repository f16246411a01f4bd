"""Text corpus preparation for language model training: filtering, deduplication, scoring, tokenising and packing.

Operators take and return DataFrames. A document has a bigint ``doc_id`` and a ``text``; null text is treated as empty,
and words are delimited by ASCII whitespace. Operators that add columns overwrite existing columns of the same name and
leave all others unchanged.

Task code is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
