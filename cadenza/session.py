"""Session helpers: a tuned local session for tests and tools, and shared scratch space.

Jobs that must cut lineage or write intermediate output use :func:`work_dir`, which lives
under the cluster's checkpoint directory (``spark.checkpoint.dir``) so that every executor
sees it. Only when no checkpoint directory is configured and Spark runs in local mode do we
fall back to a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Variant parsing must keep the last of repeated JSON keys, as standard JSON readers do.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "cadenza", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs expect."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def enable_duplicate_json_keys(spark: SparkSession) -> None:
    """Let JSON parsing keep the last value of a repeated key instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


@contextmanager
def compiled_projections(spark: SparkSession):
    """Run wide projections inside the block in methods small enough for the JVM to compile.

    HotSpot only interprets methods over 8,000 bytes, and the fused code of a projection with many typed fields is larger.
    Spark then keeps each projection apart, in small methods. The session's own setting returns afterwards.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running cadenza jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cadenza-ckpt-"))
    return sc.getCheckpointDir()


_scopes = threading.local()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint directory for one job's intermediate output.

    Inside :func:`scratch_scope` the folder is removed when the scope ends.
    """
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/cadenza-{purpose}-{uuid.uuid4().hex[:12]}"
    stack = getattr(_scopes, "stack", None)
    if stack:
        stack[-1].append(path)
    return path


def _remove(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)


@contextmanager
def scratch_scope(spark: SparkSession):
    """Remove, on exit, every work folder created inside the block (success or failure).

    Only folders made by :func:`work_dir` during the block are removed; DataFrames that read
    them must not be used after the block.
    """
    if not hasattr(_scopes, "stack"):
        _scopes.stack = []
    _scopes.stack.append([])
    try:
        yield
    finally:
        for path in _scopes.stack.pop():
            _remove(spark, path)


def reliable_checkpoint(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint directory and cut its lineage.

    The written table survives the loss of the executors that computed it, unlike a cache,
    so later stages never recompute the upstream plan. Parquet rather than ``checkpoint()``
    keeps it columnar: later jobs read only the columns they use and push filters down.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with Python file APIs."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def exists_locally(path: str) -> bool:
    return os.path.exists(local_path(path))
