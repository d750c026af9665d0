"""Small file operations through Hadoop's FileSystem, so they work on any shared storage."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a new temporary file beside ``path`` and rename it to ``path``.

    ``path`` must not exist yet: files are never replaced or deleted, so a reader sees
    either no file or the whole text.
    """
    fs, p = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(f"{path} already exists")


def write_versioned(spark: SparkSession, folder: str, seq: int, text: str) -> None:
    """Add version ``seq`` of a small document kept as numbered files in ``folder``."""
    write_text_atomic(spark, f"{folder.rstrip('/')}/{seq:08d}.json", text)


def read_latest_version(spark: SparkSession, folder: str) -> str | None:
    """The highest-numbered version in ``folder``, or ``None`` before the first."""
    names = sorted(n for n in list_names(spark, folder) if n.endswith(".json") and n[:8].isdigit())
    return read_text(spark, f"{folder.rstrip('/')}/{names[-1]}") if names else None


def new_run_folder(base: str) -> str:
    """A fresh folder name under ``base`` for one run; names sort by start time."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def latest_complete_run(spark: SparkSession, base: str, marker: str) -> str | None:
    """The newest run folder under ``base`` that holds ``marker`` (a path inside the run)."""
    runs = sorted((n for n in list_names(spark, base) if n.startswith("run-")), reverse=True)
    for run in runs:
        if exists(spark, f"{base.rstrip('/')}/{run}/{marker}"):
            return f"{base.rstrip('/')}/{run}"
    return None
