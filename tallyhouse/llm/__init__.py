"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame with a ``text`` column, plus ``doc_id`` where a row identifier is needed.
Most return the input with additional columns, overwriting any existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
