"""Where jobs keep their written tables, models and streaming progress.

Every location is derived from the session: ``spark.tavola.tables.dir`` when it
is set, otherwise a ``tavola`` folder inside the cluster's shared checkpoint
folder (``spark.checkpoint.dir``).  Nothing falls back to a machine-local
temporary folder.  Outputs are keyed by a short digest of the input folder so
that jobs run over different inputs never share tables or stream progress.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

TABLES_DIR_KEY = "spark.tavola.tables.dir"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder for written tables: set spark.checkpoint.dir "
            f"or {TABLES_DIR_KEY} on the session"
        )
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for everything the jobs write."""
    root = spark.conf.get(TABLES_DIR_KEY, None)
    return root.rstrip("/") if root else checkpoint_root(spark) + "/tavola"


def dataset_tag(base_dir: str) -> str:
    """A short stable name for an input folder."""
    return hashlib.md5(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def table_location(spark: SparkSession, base_dir: str, name: str) -> str:
    """Folder of the written table ``name`` derived from the input ``base_dir``."""
    return f"{output_root(spark)}/tables/{dataset_tag(base_dir)}/{name}"


def stream_location(spark: SparkSession, base_dir: str, name: str) -> str:
    """Folder holding a streaming job's progress and output for ``base_dir``."""
    return f"{output_root(spark)}/streams/{dataset_tag(base_dir)}/{name}"


def model_location(spark: SparkSession, base_dir: str, name: str) -> str:
    """Folder of a saved model fitted on ``base_dir``."""
    return f"{output_root(spark)}/models/{dataset_tag(base_dir)}/{name}"


def saved(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, whose shuffled data leave the disk once the rows are written.

    Spark otherwise keeps them until the driver's garbage collector comes by.
    """
    conf = rows.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        # The setting counts when a DataFrame is made, so this needs a new one.
        return rows.select("*").checkpoint()
    finally:
        conf.set(_FREE_SHUFFLES, before)
