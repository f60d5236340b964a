"""Operators that prepare a text corpus for training language models.

Most of them take a DataFrame with the columns ``doc_id`` (long) and ``text``. Extra columns
can have any name and are passed through or ignored; one that shares a name with an output
column is overwritten. Invalid UTF-8 bytes are decoded as U+FFFD, except by ``substring_dedup``,
which compares raw bytes. ``queries`` applies each operator to a directory of tables.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
