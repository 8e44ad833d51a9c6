"""Review and purchase analytics on Spark.

The package turns three raw inputs -- purchase lines, free-text movie reviews
and XML activity logs -- into staging tables and a star schema (five
dimensions around one fact table), and offers the analytic, data-quality,
streaming and incremental jobs a data team runs around that warehouse.

Layout:

* ``functions`` -- Column-level building blocks (text, XML, dates, money).
* ``sources``   -- reading and writing files, catalog tables and JDBC.
* ``operators`` -- reusable DataFrame operators (surrogate keys, null-safe
  joins, itemset mining, connected components, MinHash, versioned tables).
* ``plans``     -- the jobs: staging, dimensions, fact, analytics.
* ``streaming`` -- Structured Streaming versions of the staging jobs.
* ``queries``   -- one entry point per job, taking ``(spark, input_dir)``.
"""

__version__ = "0.1.0"
