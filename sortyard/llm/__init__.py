"""Prepare a text corpus for training: filtering, deduplication, scrubbing, mixing and packing.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Unless an operator documents
otherwise, null text is treated as empty, invalid UTF-8 is treated as U+FFFD, texts are never
truncated, empty input produces empty output, and output columns overwrite input columns of the
same name. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
