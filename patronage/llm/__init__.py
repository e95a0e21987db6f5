"""Text preprocessing for language model training: classify, deduplicate, decontaminate, tokenize, archive, shard.

Operators expect the column names of the corpus tables (see ``tables``) and ignore all other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy and Arrow but not this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
