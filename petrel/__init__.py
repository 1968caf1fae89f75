"""petrel: classification and summary jobs for labelled text and measurement tables on Spark.

The library is a set of functions that take a SparkSession or DataFrames and return DataFrames,
fitted ``pyspark.ml`` models or small model tables. All row-level work runs as Spark plans
(DataFrame operators, Spark SQL, ``pyspark.ml`` estimators and Structured Streaming); the only
Python that touches rows is the Arrow-batched term-hashing helper in ``petrel.functions.hashing``.

Subpackages:

- ``sources``: reading tables, delivered text lines and CSV files, with validation and quarantine.
- ``functions``: column expressions (tokens, term buckets, key hashing, class dictionaries).
- ``operators``: reusable steps (metrics, linear scoring, fitting, tuning, PCA, profiling).
- ``plans``: named jobs that read the input tables of a data folder and return one DataFrame.
- ``streaming``: incremental versions of the ingest, scoring and counting jobs.
"""

__version__ = "0.1.0"
