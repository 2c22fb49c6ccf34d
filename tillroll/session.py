"""A Spark session configured for the retail reports.

The settings matter at scale: adaptive execution re-plans joins and shuffle
partition counts from measured sizes and splits skewed partitions, and the
session time zone is pinned so that timestamps in CSV text and JSON output do
not depend on the machine.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tillroll", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf`` (dots as ``__``).

    Example: ``build_session(master="local[8]", spark__sql__shuffle__partitions="8")``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
