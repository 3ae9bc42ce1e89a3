"""The shared folder for checkpoints and intermediate tables, named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fechadia.session import use_default_conf


def get_workspace_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. A cluster must name one
    that all executors reach, since what is kept there has to outlive any of them.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="fechadia-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused directory path in the workspace."""
    return f"{get_workspace_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_workspace(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the workspace so the data survives executor loss."""
    get_workspace_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a Parquet table in the workspace and read it back.

    Unlike a checkpoint, the table is compressed and gives the optimizer accurate size statistics.
    Shuffle files are freed immediately, so a multi-step job only needs disk for its largest step.
    """
    spark = rows.sparkSession
    path = new_workspace_path(spark, prefix)
    with use_default_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block; lost partitions are recomputed."""
    # Without this, even a tiny cached DataFrame keeps all the partitions of its last shuffle.
    aqe_conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with use_default_conf(rows.sparkSession, aqe_conf_key, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
