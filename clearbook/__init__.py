"""clearbook: settlement reconciliation and multi-currency revenue reporting on Spark.

Every operator takes DataFrames and returns a DataFrame built only from
built-in Spark expressions, so Catalyst can push filters to the Parquet scans,
prune columns and pick join strategies, and the work runs on any cluster size.

Sub-packages:

* ``sources``   - table schemas, typed readers, report CSV export and import.
* ``functions`` - reusable column expressions (truncation, rounding, dates).
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - jobs and named queries that read the tables and call operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
