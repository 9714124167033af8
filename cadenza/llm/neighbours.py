"""Near-duplicate vectors by NN-descent, with exact link counts.

Vectors are linked if their cosine reaches a threshold. The work runs in three steps:

1. *Tight groups.* Vectors within a small angle of a leader join its group. Any two members are
   then linked for certain, so a group of any size costs one comparison per member, not per pair.
2. *NN-descent* over the leaders: from neighbours in random projections, rounds of joins compare
   the neighbours of each leader with each other and keep the closest, until few new ones come.
   Lone pairs have no neighbours that lead to them, so there are as many projections as bring any
   two linked leaders together almost surely, more in larger tables. Lists that are full of
   possible links are enlarged. Leaders that possible links connect form a pool. An audit tells
   whether linked leaders share a pool: with planted partners just within reach of some leaders,
   and with the real partners of some, found by brute force. While it fails, projections double.
3. *Links.* Within a pool, all vectors are compared with all leaders, in blocks of bounded size,
   so that no list of neighbours limits the links. The triangle inequality decides most of them
   for the whole group; the others are compared with its members, in such blocks too.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from cadenza.llm.components import connected_components
from cadenza.llm.frames import slices
from cadenza.session import reliable_checkpoint

log = logging.getLogger(__name__)

#: Largest angle to the leader within which vectors join a group.
GROUP_ANGLE = 0.15
#: Grouping ends when a smaller share of all vectors joins in a pass.
FEW = 0.005
#: Neighbours in a list at first, leaders compared at a time, and projections that start the graph.
NEIGHBOURS, PIECE, TREES = 10, 128, 6
#: Leaders that a projection brings together to find linked ones, on average and at most at a time.
BUCKET, LARGEST_BUCKET = 512, 4096
#: Chance that no projection brings two linked leaders together.
MISSED = 0.001
#: The search ends when a round adds a smaller share of possible links.
SETTLED = 0.001
#: Leaders whose partners the audit looks for, and the share of them the graph must connect.
AUDITED, WANTED_RECALL = 256, 0.98
#: Times that projections double before all leaders are compared with each other.
REPEATS = 3
#: Vectors on each side of a block that is compared at once.
CELL = 2048
#: Slack for rounding where a bound decides instead of the vectors themselves.
SLACK = 1e-6
#: The same for angles from single precision.
ROUGH = 5e-3


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length one in double precision, and which rows they are from.

    Rows that are null, empty, zero, or hold nulls or non-finite numbers are left out, and so
    are those whose length differs from the commonest in the batch's first valid row.
    """
    rows = [(k, v) for k, v in enumerate(column.to_pylist()) if v and None not in v]
    if not rows:
        return np.empty((0, 0)), np.empty(0, np.int64)
    values = np.array([v for _, v in rows], np.float64)
    with np.errstate(all="ignore"):
        values /= np.abs(values).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
        values /= np.sqrt((values**2).sum(axis=1, keepdims=True))
    good = np.isfinite(values).all(axis=1)
    return values[good], np.array([k for k, _ in rows])[good]


def _matrix(column: pa.Array, kind=np.float64) -> np.ndarray:
    """Vectors from a column of packed numbers."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, kind).reshape(len(column), -1)


def _packed(vectors: np.ndarray) -> pa.Array:
    return pa.array([v.tobytes() for v in vectors], pa.binary())


def _normalised(vectors: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, rows = unit_vectors(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), _packed(values)], names=["id", "v"])

    return vectors.mapInArrow(run, "id long, v binary")


def _bucketed(rows: DataFrame, seed: int, bits: int) -> DataFrame:
    """Add ``bucket``: on which side of random planes column ``v`` lies, which close vectors tend to share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("v"))
                planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], bits))
                sides = ((vectors @ planes > 0) * (1 << np.arange(bits))).sum(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sides, pa.int64())], names=[*batch.schema.names, "bucket"])

    return rows.mapInArrow(run, _ddl(rows) + ", bucket long")


def _projected(leaders: DataFrame, seed: int, trees: int, bits: int) -> DataFrame:
    """``key, id, v, pool`` of each leader in each of ``trees`` random projections, ``v`` in single precision."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            vectors = _matrix(batch.column(1))
            packed = _packed(vectors.astype(np.float32))
            for tree in range(trees):
                planes = np.random.default_rng((seed, tree)).standard_normal((vectors.shape[1], bits))
                key = ((vectors @ planes > 0) * (1 << np.arange(bits))).sum(axis=1) * trees + tree
                yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), batch.column(0), packed, batch.column(2)],
                                                 names=["key", "id", "v", "pool"])

    return leaders.select("id", "v", "pool").mapInArrow(run, "key long, id long, v binary, pool long")


def projections_for(leaders: int, reach: float) -> tuple[int, int]:
    """How many projections to how many bits bring vectors within ``reach`` together almost surely."""
    bits = (leaders // BUCKET).bit_length()
    together = (1 - reach / np.pi) ** bits
    return (int(np.ceil(np.log(MISSED) / np.log1p(-together))) if bits else 1), bits


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@F.pandas_udf(BinaryType())
def _single(v: pd.Series) -> pd.Series:
    """Packed doubles as packed single-precision numbers."""
    return v.map(lambda x: np.frombuffer(x).astype(np.float32).tobytes())


@F.pandas_udf(DoubleType())
def _angle(a: pd.Series, b: pd.Series) -> pd.Series:
    """The angle between packed unit vectors; null where one is missing."""
    both = a.notna() & b.notna()
    out = pd.Series(np.nan, a.index)
    if both.any():
        x, y = (np.frombuffer(b"".join(s[both])).reshape(int(both.sum()), -1) for s in (a, b))
        out[both] = np.arccos(np.clip((x * y).sum(axis=1), -1, 1))
    return out


def group_tightly(vectors: DataFrame, most: float = GROUP_ANGLE) -> DataFrame:
    """``id, v, leader, angle``: each vector's leader, itself at first, and the angle to it.

    In each pass the smallest id of a bucket, or one that leads already, invites the others.
    There are about as many buckets as vectors, so that groups form alike in tables of any size.
    """
    rows = reliable_checkpoint(vectors.select("id", "v", F.col("id").alias("leader"), F.lit(0.0).alias("angle"),
                                              F.lit(False).alias("leads")), "groups")
    total = rows.count()
    for turn in count():
        free = _bucketed(rows.filter(F.col("id") == F.col("leader")), 100 + turn, max(1, total.bit_length()))
        heads = free.groupBy("bucket").agg(F.min_by(F.struct("id", "v"), F.struct(~F.col("leads"), "id")).alias("head"))
        asked = free.join(heads, "bucket").filter((F.col("id") != F.col("head.id")) & ~F.col("leads"))
        joined = (asked.select("id", F.col("head.id").alias("new"), _angle("v", F.col("head.v")).alias("to_new"))
                  .filter(F.col("to_new") <= most))
        joined = reliable_checkpoint(joined, "groups")
        new = joined.count()
        if not new:
            return rows.drop("leads")
        led = joined.select(F.col("new").alias("id"), F.lit(True).alias("invites")).distinct()
        rows = reliable_checkpoint(
            rows.join(joined, "id", "left").join(led, "id", "left")
            .select("id", "v", F.coalesce("new", "leader").alias("leader"), F.coalesce("to_new", "angle").alias("angle"),
                    (F.col("leads") | F.coalesce("invites", F.lit(False))).alias("leads")), "groups")
        if new < FEW * total:
            return rows.drop("leads")


def _closest(pairs: DataFrame, places: int) -> DataFrame:
    """The nearest of each leader's candidates, as many as a list has ``places``."""
    best = F.array_sort(F.collect_set(F.struct((-F.round("cosine", 6)).alias("away"), F.col("other").alias("other"))))
    return pairs.groupBy("id").agg(F.slice(best, 1, places).alias("best")).select("id", F.explode("best").alias("n")).select(
        "id", F.col("n.other").alias("other"), (-F.col("n.away")).alias("cosine"))


def _compare(rows: DataFrame, places: int, piece: int = PIECE) -> DataFrame:
    """Cosines among rows ``key, id, v, worst, pool`` of one key and different pools, in pieces, where they beat ``worst``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pa.concat_batches([rest, batch])
            keys = rest.column(0).to_numpy()
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if len(keys) - whole > 50 * PIECE + piece:
                whole = len(keys) - (len(keys) - whole) % piece
            if whole:
                yield _within(rest.slice(0, whole), places, piece)
                rest = rest.slice(whole)
        if rest is not None and rest.num_rows:
            yield _within(rest, places, piece)

    together = rows.repartition("key").sortWithinPartitions("key", F.hash("id", "key"))
    return together.mapInArrow(run, "id long, other long, cosine double")


def _within(rows: pa.RecordBatch, places: int, piece: int) -> pa.RecordBatch:
    keys, ids, worst, pools = (rows.column(k).to_numpy() for k in (0, 1, 3, 4))
    vectors = _matrix(rows.column(2), np.float32)
    edges = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        for at in range(start, end, piece):
            to = min(end, at + piece)
            cosine = vectors[at:to] @ vectors[at:to].T
            own, low = ids[at:to], worst[at:to]
            cosine[pools[at:to, None] == pools[None, at:to]] = -2
            good = cosine > low[:, None]
            many = np.flatnonzero(good.sum(axis=1) > places)  # a row needs no more than a list's worth from one piece
            if len(many):
                good[many] &= cosine[many] >= np.partition(cosine[many], -places, axis=1)[:, -places, None]
            a, b = np.nonzero(good)
            out.append((own[a], own[b], cosine[a, b]))
    found = [np.concatenate(x) for x in zip(*out)]
    return pa.RecordBatch.from_arrays([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()),
                                       pa.array(found[2].astype(np.float64))], names=["id", "other", "cosine"])


def neighbour_graph(leaders: DataFrame, possible: float, reach: float, paths: DataFrame | None = None,
                    places: int = NEIGHBOURS, turn: int = 0) -> DataFrame:
    """Directed edges ``id, other, cosine`` from ``leaders`` (``id, v, pool``) to the nearest of other pools, by NN-descent.

    Projections find leaders within ``reach`` of each other; ``turn`` chooses other ones, and twice
    as many each time. Rounds go on until they hardly find edges of at least ``possible``, which are
    what callers need. ``paths`` are edges within pools, along which the search may go too.
    """
    total = leaders.count()
    short = reliable_checkpoint(leaders.select("id", _single("v").alias("v"), "pool"), "leaders")
    few = _projected(leaders, 2 * turn, TREES, max(1, (total // PIECE).bit_length())).withColumn("worst", F.lit(-2.0))
    trees, bits = projections_for(total, reach)
    many = _projected(leaders, 2 * turn + 1, trees << turn, bits).withColumn("worst", F.lit(possible))
    columns = ["key", "id", "v", "worst", "pool"]
    start = _compare(few.select(*columns), places).unionByName(_compare(many.select(*columns), places, LARGEST_BUCKET))
    graph = reliable_checkpoint(_closest(start, places), "graph")
    close = graph.filter(F.col("cosine") >= possible).count()
    while True:
        worst = graph.groupBy("id").agg(F.when(F.count("*") < places, F.lit(-2.0)).otherwise(F.min("cosine")).alias("worst"))
        steps = graph.select("id", "other") if paths is None else graph.select("id", "other").unionByName(paths.select("id", "other"))
        ties = steps.select(F.col("id").alias("key"), F.col("other").alias("id"))
        ties = ties.unionByName(steps.select(F.col("other").alias("key"), "id")).unionByName(
            steps.select(F.col("id").alias("key"), "id")).distinct()
        members = ties.join(short, "id").join(worst, "id", "left")
        members = members.select("key", "id", "v", F.coalesce("worst", F.lit(-2.0)).alias("worst"), "pool")
        graph = reliable_checkpoint(_closest(graph.unionByName(_compare(members, places)), places), "graph")
        before, close = close, graph.filter(F.col("cosine") >= possible).count()
        log.info("neighbour graph: %d possible links, %d before", close, before)
        if close <= before * (1 + SETTLED):
            return graph


def _near(graph: DataFrame, leaders: DataFrame, reach: float) -> DataFrame:
    """Edges between leaders whose groups may be linked."""
    one = leaders.select("id", "radius")
    other = leaders.select(F.col("id").alias("other"), F.col("radius").alias("far"))
    return graph.select("id", "other", "cosine").join(one, "id").join(other, "other").filter(
        F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "cosine"))) <= F.lit(reach + ROUGH) + F.col("radius") + F.col("far")).select("id", "other")


def _pools(near: DataFrame) -> DataFrame:
    """``id, pool`` of the leaders that possible links connect, directly or through others."""
    roots = connected_components(near, "id", "other")
    return reliable_checkpoint(roots.select(F.col("node").alias("id"), F.col("root").alias("pool")).unionByName(
        roots.select(F.col("root").alias("id"), F.col("root").alias("pool")).distinct()), "pools")


def _recall(placed: DataFrame, reach: float) -> float:
    """The share of possible partners in the same pool, for a bounded set of leaders, by brute force."""
    some = placed.orderBy(F.xxhash64("id"), "id").limit(AUDITED).collect()
    if not some:
        return 1.0
    ids, pools, radii = (np.array([r[k] for r in some]) for k in ("id", "pool", "radius"))
    asked = np.frombuffer(b"".join(r.v for r in some)).reshape(len(some), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, pool, radius = (batch.column(k).to_numpy() for k in ("id", "pool", "radius"))
                near = asked @ _matrix(batch.column("v")).T >= np.cos(reach + radii[:, None] + radius)
                near &= ids[:, None] != own
                together = near & (pools[:, None] == pool)
                yield pa.RecordBatch.from_arrays([pa.array([int(near.sum())]), pa.array([int(together.sum())])], names=["wanted", "found"])

    wanted, found = placed.select("id", "pool", "radius", "v").mapInArrow(run, "wanted long, found long").agg(
        F.sum("wanted"), F.sum("found")).first()
    return found / wanted if wanted else 1.0


def _planted(leaders: DataFrame, reach: float) -> tuple[DataFrame, dict[int, int]]:
    """Made-up leaders, each just within ``reach`` of a real one, and whose partners they are.

    They stand for linked pairs that nothing else leads to, which are the hardest to find.
    """
    some = leaders.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(AUDITED).collect()
    lowest, highest = leaders.agg(F.min("id"), F.max("id")).first()
    free = range(highest + 1, highest + 1 + len(some)) if some and highest < 1 << 62 else range((lowest or 0) - len(some), lowest or 0)
    rng, rows = np.random.default_rng(4), []
    for new, row in zip(free, some):
        v = np.frombuffer(row.v)
        away = rng.standard_normal(len(v))
        away -= (away @ v) * v
        made = np.cos(reach) * v + np.sin(reach) * away / max(float(np.linalg.norm(away)), 1e-9)
        rows.append((new, (made / np.linalg.norm(made)).tobytes(), 0.0))
    made = leaders.sparkSession.createDataFrame(rows, "id long, v binary, radius double")
    return made, {new: row.id for new, row in zip(free, some)}


def _met(pools: DataFrame, partners: dict[int, int]) -> float:
    """The share of planted leaders that are in the pool of their partner."""
    if not partners:
        return 1.0
    pool = {r.id: r.pool for r in pools.filter(F.col("id").isin([*partners, *partners.values()])).collect()}
    return sum(new in pool and pool[new] == pool.get(old) for new, old in partners.items()) / len(partners)


def find_pools(leaders: DataFrame, reach: float) -> DataFrame:
    """``id, pool``: linked groups of ``leaders`` (``id, v, radius``) are in one pool.

    A list that holds possible links only may have no place for another pool's. Such leaders
    search again with longer lists, among other pools, until that connects no more of them.
    """
    made, partners = _planted(leaders, reach)
    every = reliable_checkpoint(leaders.select("id", "v", "radius").unionByName(made), "planted")
    widest = leaders.agg(F.max("radius")).first()[0] or 0.0
    possible = float(np.cos(reach + 2 * widest + ROUGH))
    near = None
    for turn in range(REPEATS + 1):
        found = _connected(every, reach, possible, turn)
        near = found if near is None else near.unionByName(found)
        pools = _pools(near)
        met = _met(pools, partners)
        log.info("neighbour graph: %.3f of planted partners met", met)
        if met >= WANTED_RECALL:
            break
    if met < WANTED_RECALL:
        return leaders.select("id", F.lit(0).cast("long").alias("pool"))
    return comparable(pools.join(made.select("id"), "id", "left_anti"), leaders, reach)


def _connected(leaders: DataFrame, reach: float, possible: float, turn: int) -> DataFrame:
    """Pairs ``id, other`` of leaders whose groups may be linked; enough of them to connect all that are."""
    places = NEIGHBOURS
    paths = graph = neighbour_graph(leaders.select("id", "v", F.col("id").alias("pool")), possible, reach, turn=turn)
    near = reliable_checkpoint(_near(graph, leaders, reach), "near")
    while True:
        full = graph.groupBy("id").agg(F.count("*").alias("n"), F.min("cosine").alias("worst")).filter(
            (F.col("n") >= places) & (F.col("worst") >= possible))
        crowded = reliable_checkpoint(leaders.select("id", "v").join(full.select("id"), "id").join(_pools(near), "id"), "crowded")
        if crowded.select("pool").distinct().limit(2).count() < 2:
            return near
        places *= 2
        graph = neighbour_graph(crowded, possible, reach, paths, places, turn)
        more = reliable_checkpoint(_near(graph, leaders, reach), "near")
        if not more.head(1):
            return near
        near = near.unionByName(more)


def _placed(leaders: DataFrame, pools: DataFrame) -> DataFrame:
    """``leaders`` with their ``pool``, their own where nothing is near."""
    return leaders.join(pools, "id", "left").select("id", "v", "radius", F.coalesce("pool", "id").alias("pool"))


def comparable(pools: DataFrame, leaders: DataFrame, reach: float) -> DataFrame:
    """``pools``, or one pool of all leaders where those miss too many links."""
    recall = _recall(_placed(leaders, pools), reach)
    log.info("neighbour graph: recall %.3f", recall)
    return pools if recall >= WANTED_RECALL else leaders.select("id", F.lit(0).cast("long").alias("pool"))


def _links(asked: DataFrame, known: DataFrame, threshold: float) -> DataFrame:
    """Compare all vectors ``asked`` with all balls ``known`` that have the same key.

    ``asked`` has ``key, id, own, v`` and ``known`` also ``far, many``: the radius of the ball
    around ``v`` and how many vectors it holds. ``own`` is the group, which isn't compared with
    itself. The result has ``what, id, other, n``:

    * ``count``: vector ``id`` has ``n`` links with balls that lie within reach as a whole,
    * ``bond``: groups ``id`` and ``other`` are linked; enough of these to connect all that are,
    * ``open``: vector ``id`` may be linked with some of the ball of group ``other``.

    Keys with many vectors are dealt out in cells of bounded size, which hand on counts, not pairs.
    """
    sizes = asked.select("key", F.lit(1).alias("row"), F.lit(0).alias("column")).unionByName(
        known.select("key", F.lit(0).alias("row"), F.lit(1).alias("column"))).groupBy("key").agg(
        F.ceil(F.sum("row") / CELL).alias("rows"), F.ceil(F.sum("column") / CELL).alias("columns"))
    large = reliable_checkpoint(sizes.filter("rows > 1 or columns > 1"), "sizes")  # few, so that no join gathers a key's rows
    asked, known = (side.join(large, "key", "left").withColumns(
        {n: F.greatest(F.coalesce(n, F.lit(1)), F.lit(1)).cast("long") for n in ("rows", "columns")}) for side in (asked, known))
    place = F.xxhash64("id")
    first = asked.select(
        "key", F.pmod(place, "rows").alias("row"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)).alias("column"),
        F.lit(False).alias("ball"), "id", "own", "v", F.lit(0.0).alias("far"), F.lit(0).cast("long").alias("many"))
    second = known.select(
        "key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("row"), F.pmod(place, "columns").alias("column"),
        F.lit(True).alias("ball"), "id", "own", "v", "far", "many")
    reach = float(np.arccos(threshold))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pa.concat_batches([rest, batch])
            starts = _cells(rest)
            if len(starts) > 1:
                yield from _in_cells(rest, starts, threshold, reach)
                rest = rest.slice(int(starts[-1]))
        if rest is not None and rest.num_rows:
            yield from _in_cells(rest, np.append(_cells(rest), rest.num_rows), threshold, reach)

    cells = first.unionByName(second).repartition("key", "row", "column").sortWithinPartitions("key", "row", "column", "ball")
    return cells.mapInArrow(run, "what string, id long, other long, n long")


def _cells(rows: pa.RecordBatch) -> np.ndarray:
    """Where the cells of sorted rows start."""
    new = np.zeros(rows.num_rows, bool)
    new[:1] = True
    for k in range(3):
        column = rows.column(k).to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _in_cells(rows: pa.RecordBatch, edges: np.ndarray, threshold: float, reach: float) -> Iterator[pa.RecordBatch]:
    """What :func:`_links` finds in the cells between ``edges``."""
    ball, ids, own, far, many = (rows.column(name).to_numpy(zero_copy_only=False) for name in ("ball", "id", "own", "far", "many"))
    whole = np.where(far > 0, np.cos(reach - far - SLACK), threshold)
    touched = np.where(far > 0, np.cos(reach + far + SLACK), threshold)
    out: dict[str, list] = {"count": [], "bond": [], "open": []}
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        middle = start + int(np.searchsorted(ball[start:end], True))
        if middle in (start, end):
            continue
        vectors = _matrix(rows.column("v").slice(start, end - start))
        cosine = vectors[: middle - start] @ vectors[middle - start:].T
        cosine[own[start:middle, None] == own[None, middle:end]] = -2
        sure = cosine >= whole[middle:end]
        n = sure @ many[middle:end].astype(np.float64)
        hit = np.flatnonzero(n)
        out["count"].append((ids[start:middle][hit], np.zeros(len(hit), np.int64), n[hit].astype(np.int64)))
        a, b = _bonds(sure, own[start:middle], own[middle:end])
        out["bond"].append((a, b, np.zeros(len(a), np.int64)))
        a, b = np.nonzero((cosine >= touched[middle:end]) & ~sure)
        out["open"].append((ids[start:middle][a], own[middle:end][b], np.zeros(len(a), np.int64)))
    for what, parts in out.items():
        if sum(len(p[0]) for p in parts):
            columns = [np.concatenate(c) for c in zip(*parts)]
            yield pa.RecordBatch.from_arrays([pa.array([what] * len(columns[0])), *(pa.array(c, pa.int64()) for c in columns)],
                                             names=["what", "id", "other", "n"])


def _bonds(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of groups that connect the same groups as the matrix ``linked`` does.

    Each row and column is visited once, so dense matrices cost no more than reading them.
    """
    left, right = linked.any(axis=1), linked.any(axis=0)
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while left.any():
        new = np.array([int(left.argmax())])
        root = rows[new[0]]
        while len(new):
            left[new] = False
            a.append(rows[new])
            reached = np.flatnonzero(linked[new].any(axis=0) & right)
            right[reached] = False
            a.append(columns[reached])
            new = np.flatnonzero(linked[:, reached].any(axis=1) & left)
        b.append(np.full(sum(map(len, a)) - sum(map(len, b)), root))
    pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
    pairs = pairs[:, pairs[0] != pairs[1]]
    return pairs[0], pairs[1]


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                           threshold: float = 0.9) -> DataFrame:
    """Per vector: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``,
    ``component_id`` is the smallest id that links lead to, and ``kept`` tells whether that is
    the vector's own. Vectors that are null, zero, or hold nulls or non-finite numbers link
    with nothing. Ids are expected to be unique; rows that repeat one are treated as one vector.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("v"))
    real = _normalised(rows.filter(F.col("id").isNotNull())).groupBy("id").agg(F.min("v").alias("v"))
    reach = float(np.arccos(threshold))
    grouped = group_tightly(real, min(GROUP_ANGLE, reach / 2 - SLACK))  # so that all members of a group are linked
    groups = reliable_checkpoint(grouped.groupBy(F.col("leader").alias("id")).agg(
        F.max("angle").alias("radius"), F.count("*").alias("members"), F.min("id").alias("lowest")), "groups")
    leaders = reliable_checkpoint(groups.join(grouped.select("id", "v"), "id"), "leaders")
    pools = find_pools(leaders, reach)
    members = grouped.select("id", F.col("leader").alias("own"), "v")
    asked = members.join(pools.withColumnRenamed("id", "own"), "own").select(F.col("pool").alias("key"), "id", "own", "v")
    known = leaders.join(pools, "id").select(F.col("pool").alias("key"), "id", F.col("id").alias("own"), "v",
                                             F.col("radius").alias("far"), F.col("members").alias("many"))
    found = reliable_checkpoint(_links(asked, known, threshold), "links")
    undecided = found.filter("what = 'open'").select("id", F.col("other").alias("key"))
    partners = members.join(undecided.select(F.col("key").alias("own")).distinct(), "own", "left_semi")
    tested = reliable_checkpoint(_links(
        undecided.join(members, "id").select("key", "id", "own", "v"),
        partners.select(F.col("own").alias("key"), "id", "own", "v", F.lit(0.0).alias("far"), F.lit(1).cast("long").alias("many")),
        threshold), "links")
    both = found.unionByName(tested)
    links = both.filter("what = 'count'").select(F.col("id").alias("member"), "n")
    bonds = both.filter("what = 'bond'").select("id", "other")
    roots = connected_components(bonds, "id", "other")
    named = groups.join(roots, groups.id == roots.node, "left").select(
        F.col("id").alias("leader"), "members", "lowest", F.coalesce("root", "id").alias("root"))
    first = named.groupBy("root").agg(F.min("lowest").alias("component"))
    counted = links.groupBy(F.col("member").alias("id")).agg(F.sum("n").alias("across"))
    known = (grouped.select("id", "leader").join(named.join(first, "root").select("leader", "members", "component"), "leader")
             .join(counted, "id", "left")
             .select("id", (F.coalesce("across", F.lit(0)) + F.col("members") - 1).alias("n_links"), "component"))
    return rows.select("id").join(known, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"))
