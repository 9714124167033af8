"""Incremental loads into an existing warehouse.

* Events: a batch of new log files upserts ``users``, adds unseen seconds to ``time`` and
  appends fact rows numbered after the stored maximum, in files of their own. A record of the lines loaded from each
  log file makes the load idempotent: known lines are skipped, so rerunning a batch after
  a stop, or loading it twice, adds nothing twice.
* Catalog: newly modified song files add only unseen song and artist ids; stored rows never
  change.
* Backfill: catalog files that arrive after the plays of their songs add the fact rows that were missing.
* Reload: log files that are delivered again replace the fact rows of their old versions.
* Users: a batch of plays overwrites the stored profile of every user it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.integrity import check_foreign_keys
from cadenza.operators.joins import BroadcastLimit, fits_broadcast, join_bounded, without_ranges
from cadenza.operators.merge import unseen_rows, upsert
from cadenza.plans import star
from cadenza.plans.quality import file_date
from cadenza.plans.staging import QUARANTINE, StageResult, classify_log_lines, stage_event_logs, stage_song_files
from cadenza.plans.warehouse import Warehouse
from cadenza.schema import LOADED_LOG_FILES, MATCHED_SONG_FILES, RELATIONSHIPS, SONGPLAY_FILES
from cadenza.session import reliable_checkpoint

#: What the dimensions users and time take from a play.
PROFILE = ("user_id", "ts", "first_name", "last_name", "gender", "level")


def split_by_file_date(lines: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Log lines of files dated at most ``cutoff`` (YYYY-MM-DD), and the rest."""
    d = file_date(F.col("path"))
    cut = F.lit(cutoff).cast("date")
    return lines.filter(d <= cut), lines.filter(~(d <= cut) | d.isNull())


def split_by_modified(files: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Song files modified before ``cutoff`` (a timestamp), and those at or after it."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    return files.filter(F.col("modified_at") < cut), files.filter(F.col("modified_at") >= cut)


def upsert_users(stored_users: DataFrame, batch_plays: DataFrame) -> DataFrame:
    """Stored users merged with each batch user's latest profile, NULLs included."""
    return upsert(stored_users, star.build_users(batch_plays), ["user_id"])


def loaded_files(warehouse: Warehouse) -> DataFrame:
    """Log files already loaded and how many lines of each (the warehouse's ``loaded_log_files`` table)."""
    warehouse.ensure()
    return warehouse.table(LOADED_LOG_FILES.name).groupBy("path").agg(F.max("lines").alias("lines"))


def matched_files(warehouse: Warehouse) -> DataFrame:
    """Catalog files that all loaded plays have been matched with."""
    warehouse.ensure()
    return warehouse.table(MATCHED_SONG_FILES.name).distinct()


def seen_lines(stage: StageResult) -> DataFrame:
    """The log files of a staging run and the last line read of each, rejected ones included."""
    return stage.classified.groupBy(F.col("source_path").alias("path")).agg(F.max("line_no").alias("lines"))


def seen_song_files(stage: StageResult) -> DataFrame:
    """The catalog files of a staging run, rejected ones included."""
    return stage.classified.select(F.col("source_path").alias("path")).distinct()


def load_event_batch(warehouse: Warehouse, song_files: DataFrame, batch_lines: DataFrame,
                     mode: str = QUARANTINE, limit: BroadcastLimit = BroadcastLimit(),
                     quarantine_dir: str | None = None, zone: str = "UTC") -> DataFrame:
    """Load new log lines into the warehouse; returns the appended fact rows.

    Plays are matched with the files of the catalog ``song_files`` that earlier plays were matched with; files
    that arrived since are left to :func:`backfill_songplays`, which matches them with all plays. Lines that
    were added to a log file since it was loaded count as new. Rejected lines are written to
    ``quarantine_dir``, a new folder, if given. ``zone`` is that of the warehouse's times.
    """
    warehouse.recover()
    before = loaded_files(warehouse)
    fresh_lines = (join_bounded(batch_lines, before, "path", "left", limit)
                   .filter(F.col("line_no") > F.coalesce("lines", F.lit(0))).drop("lines"))
    stage = stage_event_logs(fresh_lines, mode, zone)
    if quarantine_dir:
        stage.rejected.write.parquet(quarantine_dir)
    plays = stage.ordered
    catalog = stage_song_files(join_bounded(song_files, matched_files(warehouse), "path", "left_semi", limit), mode)
    stored, first = warehouse.tables(), warehouse.next_key()
    warehouse.publish(
        {"users": upsert_users(stored["users"], plays)},
        added={"time": unseen_rows(stored["time"], star.build_time(plays), ["start_time"], ["start_time"]),
               **star.songplays_by_file(plays, catalog.ordered, first, limit),
               LOADED_LOG_FILES.name: seen_lines(stage)})
    return warehouse.table("songplays").filter(F.col("songplay_id") >= first)


def _unseen_catalog(stored: dict[str, DataFrame], songs: DataFrame) -> dict[str, DataFrame]:
    """Rows for the songs and artists that the warehouse lacks."""
    return {"songs": unseen_rows(stored["songs"], star.build_songs(songs), ["song_id"], ["song_id"]),
            "artists": unseen_rows(stored["artists"], star.build_artists(songs), ["artist_id"], ["artist_id"])}


def load_catalog_batch(warehouse: Warehouse, batch_files: DataFrame, mode: str = QUARANTINE,
                       quarantine_dir: str | None = None) -> dict[str, DataFrame]:
    """Add unseen song and artist ids from newly modified song files; stored rows stay.

    Rejected files are written to ``quarantine_dir``, a new folder, if given.
    """
    stage = stage_song_files(batch_files, mode)
    if quarantine_dir:
        stage.rejected.write.parquet(quarantine_dir)
    return warehouse.publish({}, added=_unseen_catalog(warehouse.tables(), stage.ordered))


def lines_naming(lines: DataFrame, songs: DataFrame, limit: BroadcastLimit = BroadcastLimit()) -> DataFrame:
    """The log lines whose song and artist are those of a staged catalog record.

    Only these two fields are typed for it. All lines are returned where the names are too many to broadcast.
    """
    names = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).dropna().distinct()
    if not fits_broadcast(names, limit):
        return lines
    named = classify_log_lines(lines, keep=("line",)).select(F.col("source_path").alias("path"), "line_no", "line", "song", "artist")
    return named.join(F.broadcast(names), ["song", "artist"], "left_semi").select("path", "line_no", "line")


def backfill_songplays(warehouse: Warehouse, log_lines: DataFrame, batch_files: DataFrame, mode: str = QUARANTINE,
                       limit: BroadcastLimit = BroadcastLimit(), quarantine_dir: str | None = None,
                       zone: str = "UTC") -> DataFrame:
    """Match loaded plays with catalog files that arrived after them; returns the appended fact rows.

    Unseen songs and artists of the files come in with them. Stored fact rows stay in their files. Of ``log_lines`` only
    those loaded already are used. Files that plays were matched with before add nothing, so a batch may be
    repeated. Rejected files are written to ``quarantine_dir``, a new folder, if given.
    """
    warehouse.recover()
    stage = stage_song_files(join_bounded(batch_files, matched_files(warehouse), "path", "left_anti", limit), mode)
    if quarantine_dir:
        stage.rejected.write.parquet(quarantine_dir)
    loaded = (join_bounded(log_lines, loaded_files(warehouse), "path", "inner", limit)
              .filter(F.col("line_no") <= F.col("lines")).drop("lines"))
    plays = stage_event_logs(lines_naming(loaded, stage.ordered, limit), zone=zone)
    stored, first = warehouse.tables(), warehouse.next_key()
    facts = star.songplays_by_file(plays.ordered, stage.ordered, first, limit)
    warehouse.publish({}, added={**_unseen_catalog(stored, stage.ordered), **facts,
                                 MATCHED_SONG_FILES.name: seen_song_files(stage)})
    return warehouse.table("songplays").filter(F.col("songplay_id") >= first)


def reload_log_files(warehouse: Warehouse, song_files: DataFrame, log_lines: DataFrame, delivered: DataFrame,
                     mode: str = QUARANTINE, limit: BroadcastLimit = BroadcastLimit(), quarantine_dir: str | None = None,
                     zone: str = "UTC") -> DataFrame:
    """Replace the plays of log files that were delivered again in corrected form; returns the fact table.

    ``log_lines`` holds the log files as they now stand and ``delivered`` the ``path`` of each one to replace. Fact rows of
    other files keep their numbers; new ones continue after the largest. Users and seconds are taken from
    all loaded files, as a corrected file may take a user's latest play away. A stopped reload may be repeated.
    Rejected lines of the new files are written to ``quarantine_dir``, a new folder, if given.
    """
    warehouse.recover()
    paths = reliable_checkpoint(delivered.select("path").distinct(), "delivered")
    whole = paths.withColumn("lines", F.lit(2**31 - 1))
    scope = loaded_files(warehouse).join(paths, "path", "left_anti").unionByName(whole)
    lines = join_bounded(log_lines, scope, "path", "inner", limit).filter(F.col("line_no") <= F.col("lines")).drop("lines")
    stage = stage_event_logs(join_bounded(lines, paths, "path", "left_semi", limit), mode, zone)
    others = stage_event_logs(join_bounded(lines, paths, "path", "left_anti", limit), mode, zone, PROFILE)
    if quarantine_dir:
        stage.rejected.write.parquet(quarantine_dir)
    plays = others.ordered.select("id", *PROFILE).unionByName(stage.ordered.select("id", *PROFILE))
    catalog = stage_song_files(join_bounded(song_files, matched_files(warehouse), "path", "left_semi", limit), mode)
    new = star.songplays_by_file(stage.ordered, catalog.ordered, warehouse.next_key(), limit)
    ranges = warehouse.table(SONGPLAY_FILES.name)
    old = without_ranges(warehouse.table("songplays"), "songplay_id", ranges.join(paths, "path", "left_semi"), limit)
    warehouse.publish({"users": star.build_users(plays), "time": star.build_time(plays),
                       "songplays": old.unionByName(new["songplays"]),
                       SONGPLAY_FILES.name: ranges.join(paths, "path", "left_anti").unionByName(new[SONGPLAY_FILES.name]),
                       LOADED_LOG_FILES.name: seen_lines(others).unionByName(seen_lines(stage))})
    return warehouse.table("songplays")


def missing_batch_keys(stored: dict[str, DataFrame], batch: dict[str, DataFrame]) -> DataFrame:
    """Keys that new rows use and the stored tables lack: ``relationship, key_value, child_rows``.

    Parents that come with the batch don't count, and stored child rows aren't read.
    """
    children = [r for r in RELATIONSHIPS if r.child_table in batch]
    return check_foreign_keys({**stored, **{r.child_table: batch[r.child_table] for r in children}}, children, stored)
