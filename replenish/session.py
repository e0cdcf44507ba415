"""Spark session settings for running the jobs.

On a cluster the session comes from the platform; ``build_session`` is for
local runs and tests and sets only what is not set already.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "replenish",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and a sized shuffle."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(SESSION_DEFAULTS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
