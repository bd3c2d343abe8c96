"""cellar: keyed, versioned and semi-structured data jobs on Spark DataFrames.

The package is organised by what a job touches:

* ``cellar.functions`` - Column expressions (tokenising, strict integer parsing,
  chunk checksums, JSON type tests).
* ``cellar.operators`` - DataFrame -> DataFrame operators: keyed aggregation,
  user map/reduce, wide-column cell reads and writes, documents, namespace and
  block audits, attempt-log analytics, approximate statistics.
* ``cellar.sources`` - readers and writers: tab-separated text, file trees,
  JSON and XML documents, clustered and compacted table layouts.
* ``cellar.streaming`` - Structured Streaming jobs with restartable sinks.
* ``cellar.plans`` - ready-made jobs over a folder of Parquet tables, each a
  function ``(spark, data_dir) -> DataFrame``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run inside tasks (user mappers and
# reducers, file readers and writers) are shipped by value, so executors need
# no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
