"""rinse: table cleaning and feature preparation on Spark DataFrames.

The library turns raw uploaded tables into model-ready ones. Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
work runs on the cluster; only per-column scalars (means, deviations, quartiles,
label counts) ever reach the driver.

Subpackages:

- ``functions``: column expressions shared by the operators (lenient casts,
  missing-value tests, line cleaning, recipe-body parsing).
- ``sources``: delimited, text and JSON readers and writers.
- ``operators``: single rules (projections, filters, fills, statistics,
  feature transforms, line cleaning, upload bookkeeping).
- ``plans``: multi-step jobs: automatic cleaning, recipes, per-dataset
  processing and the table-level jobs.
- ``streaming``: Structured Streaming jobs for landed files, uploads and
  recipes.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
