"""Prepare text corpora for language-model training.

Operators take documents (an integer ``doc_id`` and a ``text`` column), web pages or embeddings.
The following rules apply to all of them; see each operator's docstring for additional ones:

* Null text is treated as empty, and text is never truncated, whatever its length.
* Empty input produces an empty result with the usual schema.
* Reports return one row per input row, including duplicate rows and null ids, and ignore extra columns.
* Filters return their input columns unchanged, regardless of column names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
