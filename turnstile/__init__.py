"""turnstile: catalog synchronization and audience analytics on Spark.

The library turns landed multi-tenant XML catalog feeds into typed tables,
merges snapshots into soft-deleting serving tables, refreshes hierarchical
event and category master data, selects pre- and post-visit audiences from
sales and gate scans, and maintains a deduplicated message outbox.

Layout:

* ``sources``   -- table readers, landed feed pages and XML record parsing, sinks
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks
* ``plans``     -- the jobs, each a function of ``(spark, base_dir, ...)``
* ``streaming`` -- incremental forms of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
