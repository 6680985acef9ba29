"""Preparing text corpora for language models: filters, duplicates, mixing, tokens, search, shards."""

import sys

from pyspark import cloudpickle

# Executors need no copy of this package: its functions travel to them with each job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
