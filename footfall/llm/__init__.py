"""Text preprocessing for language model training: extraction, filtering, deduplication and tokenization.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

* Each input row produces one output row, unless the operator is meant to drop rows.
* Operators that add columns preserve existing columns and overwrite any with the same name. Operators
  that list their output columns ignore all other columns.
* IDs may be null or duplicated. Rows with the same ID and text get the same result.
* Empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
