"""Full refresh: raw song files and log lines to a validated, laid-out star schema.

Steps: stage both sources (quarantine side outputs kept), register the staging tables as
temporary views for the duration of the run, build the five tables, write them to a new
version, validate primary keys, NOT NULL fact columns and the five foreign keys, then
point the catalog tables at the new folders, laid out by ``start_time`` (fact) and
``artist_id`` (songs). Staging views and cached blocks are dropped whether the run
succeeds or fails; a failed run leaves the previous warehouse untouched.

Every step is deterministic (ids follow path and line order), so rerunning after a stop
produces identical tables. The staging lineage cuts written during the run are removed at
its end, whether it succeeds or fails.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.joins import BroadcastLimit
from cadenza.plans import star
from cadenza.plans.incremental import seen_lines, seen_song_files
from cadenza.plans.staging import QUARANTINE, StageResult, stage_event_logs, stage_song_files
from cadenza.plans.warehouse import Warehouse
from cadenza.schema import LOADED_LOG_FILES, MATCHED_SONG_FILES
from cadenza.session import scratch_scope

STAR_ORDER = ("songplays", "users", "songs", "artists", "time")


@contextmanager
def staging_scope(spark: SparkSession, tables: dict[str, DataFrame]):
    """Expose staging DataFrames as temp views for the block; views and caches go at exit.

    Creating a view whose name already exists fails, so two runs never share staging.
    """
    created = []
    try:
        for name, df in tables.items():
            df.createTempView(name)
            created.append(name)
        yield {name: spark.table(name) for name in created}
    finally:
        for name in created:
            spark.catalog.dropTempView(name)
        for df in tables.values():
            df.unpersist()


@dataclass
class StarBuild:
    """The staged inputs and the built tables of one load, with the record of which file each fact row came from."""

    songs_stage: StageResult
    logs_stage: StageResult
    tables: dict[str, DataFrame]


def build_star(song_files: DataFrame, log_lines: DataFrame, mode: str = QUARANTINE,
               limit: BroadcastLimit = BroadcastLimit(), zone: str = "UTC") -> StarBuild:
    """Stage both sources and build the five star tables (not yet written)."""
    songs_stage = stage_song_files(song_files, mode)
    logs_stage = stage_event_logs(log_lines, mode, zone)
    songs, plays = songs_stage.ordered, logs_stage.ordered
    tables = {
        "artists": star.build_artists(songs),
        "songs": star.build_songs(songs),
        "users": star.build_users(plays),
        "time": star.build_time(plays),
        **star.songplays_by_file(plays, songs, limit=limit),
    }
    return StarBuild(songs_stage, logs_stage, tables)


def full_refresh(spark: SparkSession, song_files: DataFrame, log_lines: DataFrame,
                 warehouse: Warehouse, mode: str = QUARANTINE,
                 limit: BroadcastLimit = BroadcastLimit(),
                 quarantine_dir: str | None = None, validate: bool = True, zone: str = "UTC") -> DataFrame:
    """Rebuild the warehouse; returns ``(table_name, row_count)`` for the five tables.

    With ``quarantine_dir`` (a new folder) the rejected song files and log lines are written
    there as Parquet side outputs. ``validate=False`` is for callers that check the tables
    themselves. Times are wall-clock times of ``zone`` in all tables. The load check, the number of plays with an
    artist, is logged and kept as a property of the fact table.
    """
    with scratch_scope(spark):
        build = build_star(song_files, log_lines, mode, limit, zone)
        staging = {"song_staging": build.songs_stage.ordered, "log_staging": build.logs_stage.ordered}
        with staging_scope(spark, staging):
            if quarantine_dir:
                build.songs_stage.rejected.write.mode("errorifexists").parquet(
                    f"{quarantine_dir}/song_files")
                build.logs_stage.rejected.write.mode("errorifexists").parquet(
                    f"{quarantine_dir}/log_lines")
            records = {LOADED_LOG_FILES.name: seen_lines(build.logs_stage),
                       MATCHED_SONG_FILES.name: seen_song_files(build.songs_stage)}
            warehouse.publish({**build.tables, **records}, recreate=True, validate=validate)
    report_load_check(warehouse)
    return report_counts(warehouse)


def load_check(warehouse: Warehouse) -> DataFrame:
    """The load check: songplays rows with an artist id."""
    return star.count_resolved_plays(warehouse.table("songplays"))


def report_load_check(warehouse: Warehouse) -> None:
    """Log the load check and store it as table property ``load_check.plays``."""
    plays = load_check(warehouse).first()[0]
    logging.getLogger(__name__).info("%s: %d plays with an artist", warehouse.database, plays)
    warehouse.spark.sql(f"ALTER TABLE {warehouse.qualified('songplays')} SET TBLPROPERTIES ('load_check.plays' = '{plays}')")


def report_counts(warehouse: Warehouse) -> DataFrame:
    """Row count per star table, computed in one distributed union of counts."""
    parts = [warehouse.table(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in STAR_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
