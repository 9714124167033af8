"""Maintenance requests against the loaded warehouse: artist deletions and id corrections.

Deletions are all-or-nothing and refused while any requested artist is referenced by a song
or a play (the restrict rule of the foreign keys). Id corrections change the artist key and
carry it into every referencing column (the cascade rule). Both publish through
:meth:`Warehouse.publish`, which validates keys and relationships before the swap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.integrity import delete_restrict, reference_counts, update_cascade
from cadenza.operators.joins import BroadcastLimit
from cadenza.plans.warehouse import Warehouse
from cadenza.session import reliable_checkpoint


def delete_artists_restricted(warehouse: Warehouse, removals: DataFrame,
                              limit: BroadcastLimit = BroadcastLimit()) -> DataFrame:
    """Apply requested artist deletions; returns one report row per distinct requested id."""
    t = warehouse.tables()
    report, new_artists, applied = delete_restrict(
        t["artists"], "artist_id", removals.select("artist_id"),
        {"songs": (t["songs"], "artist_id"), "plays": (t["songplays"], "artist_id")}, limit)
    report = report.select("artist_id", "exists", "songs", "plays", "blocked", "deleted")
    report = reliable_checkpoint(report)
    if applied:
        warehouse.publish({"artists": new_artists})
    return report


def classify_key_changes(changes: DataFrame, artists: DataFrame) -> DataFrame:
    """Status of each id-correction request, by the first rule that matches.

    ``incomplete`` (no new id), ``unknown_old`` (old id not an artist), ``superseded`` (a
    later complete request for the same old id exists; ties by larger change_id),
    ``conflict`` (new id already an artist, or shared with another open request), else
    ``applied``.
    """
    known = artists.select(F.col("artist_id").alias("_cz_known"), F.lit(True).alias("_cz_is"))
    c = changes.select("change_id", "old_artist_id", "new_artist_id", "requested_at")
    c = (c.join(known, c["old_artist_id"] == known["_cz_known"], "left")
         .withColumn("_cz_old_known", F.coalesce(F.col("_cz_is"), F.lit(False)))
         .drop("_cz_known", "_cz_is"))
    c = (c.join(known, c["new_artist_id"] == known["_cz_known"], "left")
         .withColumn("_cz_new_known", F.coalesce(F.col("_cz_is"), F.lit(False)))
         .drop("_cz_known", "_cz_is"))
    complete = F.col("new_artist_id").isNotNull()
    newest = F.max(F.when(complete, F.struct("requested_at", "change_id"))).over(
        Window.partitionBy("old_artist_id"))
    c = c.withColumn("_cz_newest", newest)
    stage1 = (F.when(~complete, F.lit("incomplete"))
              .when(~F.col("_cz_old_known"), F.lit("unknown_old"))
              .when(F.struct("requested_at", "change_id") < F.col("_cz_newest"), F.lit("superseded")))
    c = c.withColumn("_cz_stage1", stage1)
    open_new = F.count(F.when(F.col("_cz_stage1").isNull(), F.lit(1))).over(
        Window.partitionBy("new_artist_id"))
    c = c.withColumn("_cz_open_new", open_new)
    status = (F.when(F.col("_cz_stage1").isNotNull(), F.col("_cz_stage1"))
              .when(F.col("_cz_new_known") | (F.col("_cz_open_new") > 1), F.lit("conflict"))
              .otherwise(F.lit("applied")))
    return c.select("change_id", "old_artist_id", "new_artist_id", status.alias("status"))


def rename_artist_ids_cascade(warehouse: Warehouse, changes: DataFrame,
                              limit: BroadcastLimit = BroadcastLimit()) -> DataFrame:
    """Apply id corrections to artists, songs and songplays; one report row per request."""
    t = warehouse.tables()
    classified = reliable_checkpoint(classify_key_changes(changes, t["artists"]))
    applied = classified.filter(F.col("status") == "applied").select(
        F.col("old_artist_id").alias("artist_id"), F.col("new_artist_id"))
    counts = reference_counts(applied.select("artist_id"), "artist_id", {
        "artists_changed": (t["artists"], "artist_id"),
        "songs_changed": (t["songs"], "artist_id"),
        "plays_changed": (t["songplays"], "artist_id"),
    })
    report = (classified.join(counts, classified["old_artist_id"] == counts["artist_id"], "left")
              .select("change_id", "status",
                      *[F.when(F.col("status") == "applied", F.coalesce(F.col(c), F.lit(0)))
                        .otherwise(F.lit(0)).cast("long").alias(c)
                        for c in ("artists_changed", "songs_changed", "plays_changed")]))
    report = reliable_checkpoint(report)
    key_map = applied.select(F.col("artist_id").alias("old_key"), F.col("new_artist_id").alias("new_key"))
    if key_map.limit(1).count():
        changed = update_cascade(t, "artists", "artist_id", key_map,
                                 {"songs": "artist_id", "songplays": "artist_id"}, limit)
        warehouse.publish(changed)
    return report
