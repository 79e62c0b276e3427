"""Consumer-panel analytics on Spark.

From the purchases of a weighted sample of households the package estimates market value,
volume, buyers, penetration, purchase frequency, repeat rate and prices, broken down by any mix
of product, shop and household groups over many reporting periods at once.  Buyer counts are
corrected with a negative binomial (NBD) model.  It also builds household filters and merges,
labels and pivots the resulting reports.

Everything is a lazy DataFrame transformation; nothing is collected to the driver.

Layout:

* ``sources``   - declared schemas, table scans, ingestion with quarantine, file folders, sinks
* ``functions`` - column expressions: periods, NBD solver, derived ratios, filter names
* ``operators`` - DataFrame-in, DataFrame-out building blocks (lines, weights, axes, measures...)
* ``plans``     - the end-to-end KPI engine (one plan for one or many periods)
* ``streaming`` - Structured Streaming ingestion of the purchase feed
* ``jobs``      - ready-made reports over a folder of panel tables, each ``(spark, data_dir)``
"""

__version__ = "0.1.0"
