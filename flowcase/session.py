"""Session helpers: building a session and finding shared working storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "flowcase", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    join partitions at run time; the session zone is pinned so that
    timestamp text renders the same everywhere.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``.

    When the setting is absent (a local session), a folder under the session's
    warehouse directory is used and registered as the checkpoint folder, so
    that ``DataFrame.checkpoint`` and landed tables share one place.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = warehouse.rstrip("/") + "/_flowcase_work"
        spark.conf.set(CHECKPOINT_CONF, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job inside the shared working folder.

    Each call returns a new path, so a job never overwrites a table that a
    running query may still be reading.
    """
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex}"


def shuffled(df: DataFrame) -> DataFrame:
    """Have joins with ``df`` move rows between tasks instead of sending a side around through the driver.

    For tables that grow with the input.  Spark judges a stored table by its
    compressed files, so one that fills the driver's memory can pass as small.
    """
    return df.hint("merge")


def land(df: DataFrame, name: str = "landed") -> DataFrame:
    """Store ``df`` once as a parquet table in the shared working folder and continue from it.

    Used where several later steps read one intermediate table: without it,
    each reader would recompute the table's whole lineage, and a lost
    executor would recompute it again.  A written table is computed in one
    pass (a reliable RDD checkpoint computes its input twice unless cached),
    survives executor loss, and later reads prune columns and push filters
    to the scan.  It is never written to machine-local storage.
    """
    path = run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
