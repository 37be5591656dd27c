"""Where jobs write: a shared folder taken from the cluster's checkpoint setting.

Jobs cut long lineages by writing an intermediate table and reading it back,
instead of holding it only in executor memory: a lost executor then costs a
re-read, not a recomputation from the raw scan. Outputs (prepared tables,
saved models, stream sinks and checkpoints) go to the same shared folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_FOLDER = "fraudlens"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a local session gets a fresh temporary folder
    (the whole application lives on this machine); a cluster session must name
    a shared folder, so the call fails with a clear message.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="fraudlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{_PACKAGE_FOLDER}/{job}/{uuid.uuid4().hex}"


def placed(df: DataFrame, key: str, rows_per_partition: int = 250_000, least: int = 8) -> DataFrame:
    """Rows placed in partitions by ``key`` and sorted there, for passes whose result depends on the layout.

    Tree fits draw samples per partition. The number of partitions follows from
    the number of rows alone, so that the same rows give the same trees on any
    cluster.
    """
    return df.repartition(max(least, -(-df.count() // rows_per_partition)), key).sortWithinPartitions(key)


def stage(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as parquet and return a DataFrame that reads it back.

    The written table replaces the lineage, so later stages (several model
    fits, threshold passes) scan compact columnar files with pruning and
    pushdown instead of recomputing deduplication and encoding.
    """
    spark = df.sparkSession
    path = f"{folder or run_dir(spark, 'stage')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
