"""Session helpers: the shared work folder and a ready-made local session."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only when that is unset and
    Spark runs in local mode (tests, a laptop) is a local folder under the
    system's temporary folder used and set as the checkpoint folder, the same
    one for every local session, so a model built once is found again.
    """
    sc = spark.sparkContext
    # The setting itself, not getCheckpointDir(): that is a new folder in each application.
    current = spark.conf.get(_CHECKPOINT_KEY, None)
    if current or sc.getCheckpointDir():
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return (current or sc.getCheckpointDir()).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (for example on HDFS or an "
            "object store): intermediate tables and stream state are written there")
    path = os.path.join(tempfile.gettempdir(), "affinity-work")
    os.makedirs(path, exist_ok=True)
    sc.setCheckpointDir(path)
    spark.conf.set(_CHECKPOINT_KEY, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate feeds several branches of a plan (both sides of
    a self-join): each branch then reads the written rows instead of recomputing
    them, and a lost executor does not recompute the whole chain.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def local_session(app_name: str = "affinity", cores: int | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    cores = cores or int(os.environ.get("AFFINITY_CORES", "8"))
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]").appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("AFFINITY_DRIVER_MEMORY", "16g"))
        .config("spark.sql.warehouse.dir",
                os.path.join(tempfile.gettempdir(), "affinity-work", "warehouse"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
