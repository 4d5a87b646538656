"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with the columns ``doc_id`` and ``text`` and reads
each text in full. Other columns may have any name: scoring operators ignore them, and operators
that filter or rewrite documents pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
