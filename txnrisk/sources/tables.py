"""Readers for the transaction tables and the session's shared working folder."""

from __future__ import annotations

import gc
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from txnrisk.schema import TXN_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transaction log, columns in their stored order."""
    return read_table(spark, data_dir, "txns").select(*TXN_COLUMNS)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_scores")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_lines")


def read_risk_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_periods")


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and job outputs.

    It is ``spark.checkpoint.dir`` when the session names one; otherwise a folder inside
    the SQL warehouse. A cluster whose warehouse is a folder of one machine has to name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if _is_spark_uuid_dir(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = warehouse.rstrip("/") + "/_txnrisk"
    sc.setCheckpointDir(configured)
    return configured


def _is_spark_uuid_dir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the given path.
    name = os.path.basename(path.rstrip("/"))
    try:
        uuid.UUID(name)
        return True
    except ValueError:
        return False


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping a folder the session already names."""
    shared_dir(spark)


def job_dir(spark: SparkSession, name: str, data_dir: str | None = None) -> str:
    """Default output folder of a named job inside the shared folder.

    With ``data_dir`` the folder is specific to that input, so jobs over different logs
    never share saved reports or maintained tables.
    """
    path = os.path.join(shared_dir(spark), "jobs", name)
    if data_dir is not None:
        digest = hashlib.sha256(os.path.abspath(data_dir).encode()).hexdigest()[:12]
        path = os.path.join(path, f"{os.path.basename(data_dir.rstrip('/')) or 'data'}-{digest}")
    return path


def new_table_path(spark: SparkSession, name: str) -> str:
    """A folder in the shared folder that no other table has."""
    return os.path.join(shared_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage like a checkpoint (a lost executor re-reads files instead of
    recomputing), and later steps read only the columns they use. Each call writes a new
    folder, so concurrent jobs never share one.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def free_disk(spark: SparkSession, *paths: str) -> None:
    """Delete tables that the caller saved in this run and that nothing reads any more, and finished shuffles.

    Spark removes the files of a shuffle when its driver collects the objects that stand for it.
    Asked for here, this happens between two large steps and not long after both.
    """
    jvm = spark.sparkContext._jvm
    for path in paths:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    # The first round finds the plans, and only the second one the shuffles that they held.
    for _ in range(2):
        gc.collect()
        jvm.System.gc()
