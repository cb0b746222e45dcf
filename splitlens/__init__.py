"""splitlens: A/B-experiment analytics as Spark DataFrame transformations.

From an exposure log and product event tables the library attributes users to
experiment arms, computes daily business, chat, engagement, retention and cohort
metrics per arm, compares arms with posterior draws, uplift, chance to win and a
verdict, and writes repeatable snapshot and result tables for many experiments
in one job.

Layout:

* ``sources``   -- declared-schema table readers and the experiment catalogue.
* ``functions`` -- column helpers: exact half-up ratios, hashed normal draws.
* ``operators`` -- attribution rules, the metric builders and the registry.
* ``plans``     -- statistics, trends, heatmaps, reports and batch jobs.
* ``streaming`` -- incremental refresh of snapshots with Structured Streaming.
* ``queries``   -- ready-to-run jobs of ``(spark, data_dir)`` with defaults.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
