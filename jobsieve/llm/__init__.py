"""Operators that prepare text corpora, conversations and embeddings for training language models.

Nothing else in the package depends on this subpackage. Each module defines one DataFrame operator
and a job with the signature ``(spark, data_dir)`` that applies it to a stored table.
"""

import sys

from pyspark import cloudpickle

# Serialise this code with each task so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
