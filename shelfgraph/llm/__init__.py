"""Jobs that turn raw web text into training data: filtering, deduplication, scoring and packing.

Functions that run in Python workers are sent by value, but what they cache is found by name, so
executors need a copy of this package beside numpy and pyarrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
