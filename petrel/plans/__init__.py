"""Named jobs. Each public job takes ``(spark, data_dir)`` and returns one DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. Jobs that also write
side outputs (models, quarantines, reports) take an ``out_dir``; when it is not given they use a
new folder under the session's ``spark.checkpoint.dir``.
"""
