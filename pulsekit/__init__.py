"""pulsekit: heart-rate workout analytics on Apache Spark.

The package loads two-section CSV exports from fitness devices into typed
workout and sample tables, in batch or as a stream, and reports how each
workout, athlete or sport spreads its heart-rate readings over training zones.

Layout:

* ``functions``  column expressions (CSV tokenising, clock parsing, rounding,
  zone lookup) that stay inside the JVM and whole-stage code generation;
* ``sources``    readers for the landed exports and the stored tables;
* ``operators``  DataFrame-to-DataFrame building blocks (zones, keys, lookups,
  data-quality checks);
* ``plans``      the end-to-end jobs, including the writers that append to the
  stored tables;
* ``streaming``  Structured Streaming versions of the import and the zone
  report.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
