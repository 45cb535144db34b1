"""Preparing text corpora for language-model training: filtering, de-duplication, mixing, tokens."""

import sys

from pyspark import cloudpickle

# executors need not have this package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])
