"""LLM training data preparation: archive ingestion, filtering, deduplication, redaction, tokenization and sharding."""

import sys

from pyspark import cloudpickle

# Pickle by value to ship code with each task, so executors need its dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
