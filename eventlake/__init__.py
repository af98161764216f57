"""eventlake: a Spark-native pipeline for product-analytics event exports.

The package turns daily export archives and staged Parquet feeds into a bronze
raw-event layer, a silver star schema (event fact plus device, location, session
and property dimensions keyed by deterministic hashes) and a gold view, keeps them
current with incremental and Structured Streaming refreshes, and serves the usual
product-analytics reports over the same tables.

Layout:

* ``sources``   -- readers: feed tables, file listings, zip archives, landed lines.
* ``functions`` -- column expressions: surrogate keys, JSON property access, stamps.
* ``operators`` -- reusable DataFrame operators: earliest copy per key, gap
  sessionization, connected components, refresh rules.
* ``plans``     -- the models and reports as pure ``DataFrame -> DataFrame`` code.
* ``sinks``     -- table, landing-folder and CSV writers.
* ``streaming`` -- Structured Streaming jobs.
* ``jobs``      -- runnable jobs taking ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
