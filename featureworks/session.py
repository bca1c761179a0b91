"""Session helpers: where jobs keep stores, checkpoints and saved models."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """Shared folder the cluster names in ``spark.checkpoint.dir``.

    Stores, streaming checkpoints and model bundles written by the jobs live below it,
    so every executor and a restarted driver can reach them. On a cluster a session
    without the setting is refused; only a ``local[...]`` session, whose executors share
    one machine, gets a new temporary folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if not configured and current:
        configured = current
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="featureworks-")
    if not current:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the storage root for one run of the job ``name``."""
    return f"{storage_root(spark)}/featureworks/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df, name: str = "materialized"):
    """Write ``df`` as Parquet below the shared folder and return it read back.

    The lineage is cut, the rows survive the loss of any executor, and later readers get
    Parquet column pruning and statistics.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
