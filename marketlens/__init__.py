"""App-market and campaign analytics as Spark DataFrame jobs.

The package cleans app-store catalogs, unifies two stores into one catalog,
profiles categories, ratings, prices and sizes, scores market and search
opportunities, computes campaign funnels and unit economics, and writes the
results as tables and JSON reports.

Layout:

* ``functions``  -- Column builders: text parsers, rounding, guarded ratios,
  bands, exact distributed percentiles, top-k helpers.
* ``sources``    -- readers and writers: Parquet tables, catalog CSV, saved
  search responses, campaign workbooks, JSON reports.
* ``operators``  -- pure ``DataFrame -> DataFrame`` analyses.
* ``plans``      -- end-to-end jobs over a folder of input tables, each a
  function of ``(spark, tables_dir)``.
* ``streaming``  -- continuous ingestion of saved search responses.
"""

__version__ = "0.1.0"
