"""Operators that prepare text for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables.  Python workers get this package's code with each task, so
they need not have it on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
