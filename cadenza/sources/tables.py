"""Landing tables: raw song files, log lines and change requests stored as Parquet.

A landing folder holds one Parquet table per source, as a file-listing job would deliver
them: ``song_files`` (path, body, modified_at), ``log_lines`` (path, line_no, line),
``artist_key_changes`` and ``artist_removals``. Reads are lazy; Spark prunes columns and
pushes filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landing(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{landing_dir.rstrip('/')}/{name}.parquet")


def spread_small_scan(scan: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-spread a file scan that yields fewer splits than the session has cores.

    Parsing JSON is the costly step of staging; a landing table held in one small file
    would otherwise be parsed by a single task. Large tables arrive in many splits and are
    returned unchanged. Only call this on a plain scan: counting its splits lists files but
    runs no job.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() >= cores:
        return scan
    return scan.repartition(cores, *[F.col(k) for k in keys])


def song_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw song files: ``path``, ``body``, ``modified_at``."""
    return spread_small_scan(read_landing(spark, landing_dir, "song_files"), ["path"])


def log_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw log lines: ``path``, ``line_no``, ``line``."""
    return spread_small_scan(read_landing(spark, landing_dir, "log_lines"), ["path", "line_no"])


def artist_key_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Requested artist id corrections."""
    return read_landing(spark, landing_dir, "artist_key_changes")


def artist_removals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Requested artist deletions."""
    return read_landing(spark, landing_dir, "artist_removals")
