"""cadence: product analytics and experimentation on Spark.

The package is organised by role:

* ``sources``   - fixed-schema readers for the six raw inputs and report sinks.
* ``functions`` - ``Column -> Column`` helpers (calendar parts, salted digests,
  normal distribution expressions) and tail probabilities evaluated on
  summary rows.
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks
  (cleaning, profiling, exact quantiles, histograms, box statistics, ...).
* ``plans``     - the analyses themselves: one function per query taking
  ``(spark, tables_dir)`` plus the dated report and cleaning jobs.
* ``streaming`` - Structured Streaming versions of the feed ingest and the
  running feed aggregates.
"""

__version__ = "0.1.0"
