"""shelfsight: retail point-of-sale cleaning, profiling and revenue modelling on Spark.

The package turns dirty transaction exports into a clean table, a model-ready
table and a ranking of products by predicted revenue.  Every step is a
DataFrame -> DataFrame function built from Spark SQL expressions, so the work
is planned by Catalyst and runs distributed; only small statistics (group
modes, category means, feature levels, the regression's normal equations)
are ever materialised, and those are written to the session's checkpoint
folder rather than held on the driver.

Layout:
  sources/    table readers, landed CSV parsing, zone publishing, file manifests
  functions/  column expressions: parsing, validation rules, hashing
  operators/  reusable DataFrame operators (validation, imputation, encoding, ...)
  plans/      the end-to-end jobs assembled from operators
  streaming/  Structured Streaming versions of validation, scoring and upserts
  jobs.py     one function per named job, taking (spark, data_dir)
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
