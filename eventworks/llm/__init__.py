"""Prepare a text corpus for training language models: filter, deduplicate, mix, pack, shard, archive and search it.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators that return corpus rows pass all
other columns through, except that an output column overwrites any input column with the same name. Inputs are
evaluated more than once, so they must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only its third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
