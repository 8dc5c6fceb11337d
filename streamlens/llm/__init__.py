"""Operators for preparing text corpora: cleaning, deduplication, labelling, tokenising.

The functions here run inside Python workers too.  They travel there by value,
so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
