"""triplake: batch and streaming jobs for taxi and for-hire trip records on Spark.

The package ingests monthly trip files (CSV from disk or URLs, Parquet from a
lake), cleans and profiles them, harmonises the yellow and green feeds into one
trip table, computes revenue and demand reports, and publishes results to
Parquet, catalog tables or JDBC databases.  Every step is expressed with the
DataFrame API so that Catalyst plans it and the work spreads over the cluster.

Layout:

* ``triplake.schemas``   - per-service column names and declared types.
* ``triplake.functions`` - column expressions (month cut, exact sums, CSV fields).
* ``triplake.sources``   - readers: given tables, CSV variants, raw lines, URLs, lake.
* ``triplake.operators`` - DataFrame-to-DataFrame transformations.
* ``triplake.sinks``     - writers: single-file reports, period overwrite, tables.
* ``triplake.plans``     - end-to-end jobs that read, transform and write.
* ``triplake.streaming`` - Structured Streaming versions of ingest and reporting.
"""

__version__ = "0.1.0"
