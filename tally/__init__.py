"""Spark jobs for purchase analytics, data-quality audits, word counts,
benchmark-log parsing and request ingestion.

Layout:

* ``tally.sources``   readers and writers (tables, CSV, text, logs, stored table)
* ``tally.functions`` column expressions (audit rules, typed casts, line splitting)
* ``tally.operators`` DataFrame -> DataFrame jobs
* ``tally.plans``     ready-made queries taking ``(spark, data_dir)``
* ``tally.streaming`` Structured Streaming ingestion of request feeds
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
