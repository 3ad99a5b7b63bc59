"""Detect anomalies in very large payment transaction tables with PySpark.

``functions``  column expressions: features, detectors, timestamp arithmetic, seeded random values
``sources``    schemas, readers, result folders and updatable tables
``operators``  DataFrame transformations and fitted models
``plans``      batch jobs, each called as ``job(spark, data_dir)``
``streaming``  Structured Streaming jobs with the same signature
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few NumPy routines with the tasks that call them, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
