"""seriesbay: a Spark-native warehouse for dated observations such as economic indicators.

The package cleans landed CSV feed responses, merges new and revised observations into a star
schema (``dim_series``, ``dim_date``, ``fact_observation``), and reports each series' latest value,
change from the previous stored period and freshness, with checks for missing, stale, duplicate
and orphaned data.

Layout:

- ``functions``: column expressions (cleaning, parsing, calendar, change arithmetic).
- ``sources``: readers for warehouse folders and landed response files.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: jobs over a warehouse folder, taking ``(spark, tables_dir, ...)``.
- ``streaming``: Structured Streaming jobs that keep results current as files land.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
