"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Unless
documented otherwise, null text is treated as an empty string, text is never truncated, and empty
input produces empty output. Extra columns do not affect an operator: they are ignored or passed
through, and overwritten only if they share a name with an output column.

Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
