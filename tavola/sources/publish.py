"""Versioned publishing of result tables and models.

A published table lives in a folder holding one sub-folder per version and an
append-only ``_log`` table naming the versions whose write completed.  A
publish writes a new version folder and then appends its name to the log, so:

* readers always see a complete version (a write that fails part-way is
  never logged, and a rerun simply publishes a newer version);
* nothing is ever deleted or overwritten, so a job cannot remove files that
  an earlier run, another job or a user put there.

Old versions are kept; removing them is a retention decision left to the
storage's own lifecycle rules.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "_log"


def new_version() -> str:
    """A version name that sorts by creation time and is unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def log_version(spark: SparkSession, location: str, version: str, key: int | None = None) -> None:
    """Record that a version is complete, which makes it the current one."""
    spark.createDataFrame([(version, key)], "version string, key bigint").write.mode("append").parquet(
        f"{location}/{LOG}"
    )


def versions(spark: SparkSession, location: str) -> DataFrame | None:
    """The log of completed versions (``version``, ``key``), or None when nothing was published.

    Only a missing log means that; one that cannot be read is an error, as a
    job that took it for an empty table would drop all earlier rows.
    """
    try:
        return spark.read.parquet(f"{location}/{LOG}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_version(spark: SparkSession, location: str, before_key: int | None = None) -> str | None:
    """Newest completed version (optionally among those logged with a key below ``before_key``)."""
    log = versions(spark, location)
    if log is None:
        return None
    if before_key is not None:
        row = log.filter(F.col("key") < before_key).orderBy(F.col("key").desc(), F.col("version").desc()).first()
        return row["version"] if row else None
    return log.agg(F.max("version")).first()[0]


def version_path(location: str, version: str) -> str:
    """Folder of one version; plain reads of ``location`` skip it, so they fail instead of mixing versions."""
    return f"{location}/_versions/v={version}"


def publish(df: DataFrame, location: str, key: int | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table at ``location`` and return the written rows."""
    spark = df.sparkSession
    version = new_version()
    path = version_path(location, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    log_version(spark, location, version, key)
    return spark.read.parquet(path)


def read_latest(spark: SparkSession, location: str) -> DataFrame | None:
    """The newest completed version of a published table, or None."""
    version = latest_version(spark, location)
    return spark.read.parquet(version_path(location, version)) if version else None


def read_every(spark: SparkSession, location: str, part: str) -> DataFrame | None:
    """Rows of the table ``part`` in all completed versions at ``location`` with their version ``v``, or None."""
    log = versions(spark, location)
    if log is None:
        return None
    every = spark.read.option("basePath", f"{location}/_versions").parquet(version_path(location, f"*/{part}"))
    return every.join(log.select(F.col("version").alias("v")), "v", "left_semi")


def save_model(model, location: str) -> str:
    """Save an MLlib model as a new version; returns its path."""
    spark = SparkSession.getActiveSession()
    version = new_version()
    path = version_path(location, version)
    model.write().save(path)
    log_version(spark, location, version)
    return path


def latest_model_path(spark: SparkSession, location: str) -> str | None:
    version = latest_version(spark, location)
    return version_path(location, version) if version else None
