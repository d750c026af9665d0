"""A local session with the settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A ``local[cores]`` session for tests and single-machine runs.

    On a cluster, build the session as usual; the jobs only rely on UTC time and AQE.
    ``checkpoint_dir`` is used only when the session does not name one already.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("txnrisk")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
