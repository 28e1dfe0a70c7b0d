"""Spark session helpers and the shared folder for written intermediate tables."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "meterflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Only settings that are still unset are filled in, so a cluster's own
    configuration (partitions, checkpoint folder, memory) always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a local one only if none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder that every
    executor can reach; it is read from the session and never replaced.  Without
    the setting a local run gets a folder of its own, and a cluster an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="meterflow-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def shared_path(spark: SparkSession, *parts: str) -> str:
    """Path of a table folder under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "meterflow", *parts)


def fresh_shared_path(spark: SparkSession, name: str) -> str:
    """A new, unused table folder under the shared checkpoint folder."""
    return shared_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED_FLAG = "meterflow.python.shipped"
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the ``meterflow`` package importable in executor Python workers.

    Pandas UDFs and ``mapInPandas`` functions refer to library code by module,
    so executors must be able to import it.  The package folder is zipped once
    per session and added with ``addPyFile``, which copies it to every
    executor.  Nothing is done when the package is already installed there
    (the flag can be preset to ``true`` in the session configuration).
    """
    with _SHIPPING:  # models are fitted side by side
        if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
            return
        import shutil

        package_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="meterflow-pkg-")
        archive = shutil.make_archive(os.path.join(staging, "meterflow"), "zip",
                                      root_dir=os.path.dirname(package_dir), base_dir="meterflow")
        spark.sparkContext.addPyFile(archive)
        spark.conf.set(_SHIPPED_FLAG, "true")


def checkpointed(df):
    """Reliable checkpoint of ``df`` in the session's shared checkpoint folder.

    Cuts the lineage so later stages, and recomputation after a lost executor,
    start from the written data.  The folder is taken from the session, or
    created locally when the session names none.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
