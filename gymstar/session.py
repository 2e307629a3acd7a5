"""Spark session settings the reports rely on, and where jobs keep state."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every report assumes: UTC wall clock (timestamps are stored without a
# time zone), adaptive execution for runtime re-planning of joins, skew splits
# and partition coalescing, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "gymstar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the reports."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder that jobs keep results and state in, the same one in every session.

    It is the folder that the cluster names in ``spark.checkpoint.dir``. Where that
    is unset, jobs use a folder in the SQL warehouse directory, which executors share too.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_jobs")
    # Spark adds a folder of its own for each session below the one that was set.
    return context.getCheckpointDir().rstrip("/").rsplit("/", 1)[0].removeprefix("file:")
