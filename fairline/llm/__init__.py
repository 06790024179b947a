"""Operators that turn a text corpus into training data for language models.

A *document* is a row with an integer ``doc_id`` and a string ``text``; either may be null. Rows
are keyed by both columns, so rows with the same id and text get the same result. Other columns
pass through, unless an operator overwrites them with an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
