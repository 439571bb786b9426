"""reelhouse: curation of a large short-video catalog on Apache Spark.

The package turns the data work of a video library manager into Spark jobs:
ingesting raw metadata records, merging them into a keyed catalog, planning
downloads under per-account quotas, building fair review and playlist queues,
applying logs of ratings and key presses, planning clean-ups that keep
tombstones, and reporting on catalog health.

Layout:

* ``sources``   typed readers and writers for tables, JSON records and text lists
* ``functions`` column expressions (names, dates, URLs, labels, paths, formats)
* ``operators`` DataFrame-to-DataFrame building blocks (queues, reports, ...)
* ``plans``     batch jobs that read a catalog, run operators and write results
* ``streaming`` Structured Streaming versions of the ingest and log jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
