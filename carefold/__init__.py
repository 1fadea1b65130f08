"""carefold: incremental health-insurance ETL on Spark DataFrames.

The library keeps Parquet copies of relational sources current by a
tracking column, folds master data into nested profiles, builds
search-ready prior-authorization and e-prescription documents, and
merges overlapping transaction sources into a drug-utilization report.

Layout:

* ``sources``   - table reads, JDBC scans, Parquet and document sinks,
                  the shared state folder.
* ``operators`` - incremental sync (offsets, batches, merge), joins and
                  set operations, nesting.
* ``functions`` - column rules (casts, formats, approval flags, pricing).
* ``plans``     - the jobs built from those pieces, each a function of
                  ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming feeds over landed data.
"""

__version__ = "0.1.0"
