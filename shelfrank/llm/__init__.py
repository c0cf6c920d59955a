"""Text corpus preprocessing for language model training; see ``README.md`` in this folder.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they preserve all input rows and columns and add their output columns, overwriting any
with the same name. Empty input produces an empty DataFrame.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
