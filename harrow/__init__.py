"""harrow: DataFrame operators and jobs for panel analytics, table cleaning,
profiling, HTML record extraction and regression, built on PySpark.

Layout:
  sources/    reading tables, CSV files, stored pages; writing tables and views
  functions/  Column-level helpers (ratios, address parts, recoding, URL parts)
  operators/  DataFrame -> DataFrame building blocks (joins, peaks, fills, dedup)
  ml/         feature preparation, regression fits, neighbour search, metrics
  plans/      end-to-end queries over a folder of tables, one function per query
  streaming/  incremental and streaming versions of the jobs
"""

__version__ = "0.3.0"
