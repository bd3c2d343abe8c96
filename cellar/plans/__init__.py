"""Ready-made jobs over a folder of Parquet tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``), runs on
Spark and returns its result. Jobs that write output put it in a fresh folder
below the shared root named by ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""
