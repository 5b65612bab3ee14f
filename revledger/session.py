"""A Spark session configured for the revenue jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "revledger", **conf: str) -> SparkSession:
    """Get or create a session with adaptive execution (runtime join choice,
    skew-join splitting, partition coalescing) and UTC time zone. Extra
    settings are passed as keyword arguments with dots written as
    underscores, e.g. ``spark_sql_shuffle_partitions="8"``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update({k.replace("_", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
