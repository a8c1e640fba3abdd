"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` and a ``text``. Both are nullable and need not be unique: a null
text is treated as empty, rows with the same id but different texts are distinct documents, and rows that
match on both are called duplicate rows. Other columns may have any name and never affect the result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
