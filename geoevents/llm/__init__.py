"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenization.

The operators take DataFrames of documents with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise:

- Null text is treated as empty, and text of any length is processed without truncation.
- Every row is treated as a document, even if its ID is null or duplicated.
- Other columns are passed through. Any with the same name as an output column are overwritten.
- Empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
