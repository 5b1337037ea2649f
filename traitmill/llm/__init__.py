"""LLM training data preparation: filtering, deduplication, formatting and packing.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Extra input columns never
collide with internal ones, regardless of their names, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
