"""Session construction and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package relies on: UTC for all timestamp
# arithmetic, adaptive execution for skewed shuffles, Arrow for Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "streamlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators need to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        DEFAULT_CONF["spark.sql.streaming.stateStore.providerClass"],
    )
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder)
    as the cluster sets it.  Only when neither is set, as in local runs and
    tests, a fresh temporary folder is created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="streamlens-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint root and read it back.

    Later steps start from the written table, also after a lost executor, and Spark
    knows its size when it plans them.
    """
    path = os.path.join(new_work_dir(df.sparkSession, name), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Send this package's functions to Python workers by value, so executors need no copy of it."""
    import streamlens
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(streamlens)
