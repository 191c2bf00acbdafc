"""Ingest, clean, explore and model nonprofit tax returns (form 990) on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
