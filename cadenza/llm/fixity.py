"""WARC archives and a Merkle audit that locates damage between replicas of them.

An archive is a file of gzip members with one WARC record each. The audit hashes every stored
record as it lies in the file, with its offset, and combines runs of ``FANOUT`` neighbours into
nodes level by level, up to one root per archive. Two replicas are compared from the roots
down: only the children of nodes that differ are looked at, so an intact archive costs one
comparison and a damaged record a few per level.

Each archive is read by one task in pieces, and is as large as its writer made it; the trees are
built by Spark aggregations and stored, so an audit can be repeated without reading archives.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.frames import partitions_for, slices
from cadenza.llm.token_store import open_folder
from cadenza.session import reliable_checkpoint

FANOUT = 16
#: Page content in one archive, in millions of bytes.
ARCHIVE_MB = 16
READ_BYTES = 1 << 20
RECORDS_SCHEMA = "archive string, position long, offset long, length long, hash binary"


def warc_record(url: str, content: bytes, date: str) -> bytes:
    """One WARC/1.1 resource record; its id follows from address and content."""
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{url}\n{hashlib.sha256(content).hexdigest()}")
    head = ("WARC/1.1\r\nWARC-Type: resource\r\n"
            f"WARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Target-URI: {' '.join(url.split())}\r\nWARC-Date: {date}\r\n"
            f"WARC-Payload-Digest: sha256:{hashlib.sha256(content).hexdigest()}\r\n"
            f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {len(content)}\r\n\r\n")
    return head.encode() + content + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, url: str = "url", html: str = "html",
                   date: str = "2024-01-01T00:00:00Z", archive_mb: int = ARCHIVE_MB) -> DataFrame:
    """Write pages to WARC files in ``folder``, which must be new; returns the list of files.

    The list is a Parquet table ``archive, file, url, position`` with a row per record, in the
    subfolder ``index``. It names the files of the tasks that succeeded. A null page is an empty
    record, a null address an empty one.
    """
    rows = pages.select(F.coalesce(F.col(url), F.lit("")).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    order = ["url", F.xxhash64("html")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        archive = f"pages-{task.partitionId():06d}"
        file, position = f"{archive}-{task.taskAttemptId()}.warc.gz", 0
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{file}", compression=None) as out:
            for batch in slices(batches):
                urls = batch.column(0).to_pylist()
                for address, page in zip(urls, batch.column(1).to_pylist()):
                    pack = zlib.compressobj(6, zlib.DEFLATED, 31)  # 31: a gzip member, without a time in its header
                    out.write(pack.compress(warc_record(address, page.encode(), date)) + pack.flush())
                n = len(urls)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([archive] * n, pa.string()), pa.array([file] * n, pa.string()), pa.array(urls, pa.string()),
                     pa.array(range(position, position + n), pa.int64())], names=["archive", "file", "url", "position"])
                position += n

    schema = "archive string, file string, url string, position long"
    parts = partitions_for(rows, "html", archive_mb)
    (rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .mapInArrow(write, schema).write.parquet(f"{folder}/index"))
    return pages.sparkSession.read.schema(schema).parquet(f"{folder}/index")


def stored_records(file) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and SHA-256 of each gzip member of an open file, as stored.

    What can't be unpacked, up to the next member that can, counts as part of one record, so
    damage never hides the records behind it.
    """
    offset, data, ended = 0, b"", False
    digest, length, pack = hashlib.sha256(), 0, zlib.decompressobj(31)
    broken = False

    def use(part: bytes) -> None:
        nonlocal length
        digest.update(part)
        length += len(part)

    while True:
        if len(data) < READ_BYTES // 2 and not ended:
            more = file.read(READ_BYTES)
            ended, data = not more, data + more
        if not data:
            break
        if broken:  # look for the next member's header
            at = data.find(_MEMBER, 1)
            if at < 0 and not ended and len(data) > len(_MEMBER):
                at = len(data) - len(_MEMBER)
                use(data[:at])
                data = data[at:]
                data += file.read(READ_BYTES)
                continue
            at = len(data) if at < 0 else at
            use(data[:at])
            data = data[at:]
        else:
            try:
                pack.decompress(data)
            except zlib.error:
                broken = True
                continue
            rest = len(pack.unused_data)
            use(data[:len(data) - rest])
            data = data[len(data) - rest:]
            if not pack.eof:
                continue
        yield offset, length, digest.digest()
        offset += length
        digest, length, pack, broken = hashlib.sha256(), 0, zlib.decompressobj(31), False
    if length:  # the file was cut off inside a record
        yield offset, length, digest.digest()


#: How each member written by :func:`write_archives` starts.
_MEMBER = bytes([31, 139, 8, 0, 0, 0, 0, 0])


def hash_archives(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """``archive, position, offset, length, hash`` of all records; files: ``archive, file``.

    A file that is missing has no records.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for archive, name in zip(*(c.to_pylist() for c in batch.columns)):
                try:
                    file = store.open_input_stream(f"{path}/{name}", compression=None)
                except FileNotFoundError:
                    continue
                with file:
                    rows: list[tuple] = []
                    for position, (offset, length, digest) in enumerate(stored_records(file)):
                        rows.append((archive, position, offset, length, digest))
                        if len(rows) == 4096:
                            yield _records(rows)
                            rows = []
                    yield _records(rows)

    files = files.select("archive", "file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, RECORDS_SCHEMA)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                      names=["archive", "position", "offset", "length", "hash"])


@dataclass(frozen=True)
class MerkleTree:
    """``levels[0]`` has a node for each record, the last level one root per archive."""

    levels: list[DataFrame]


def merkle_tree(records: DataFrame, depth: int | None = None) -> MerkleTree:
    """Combine records' hashes and offset ranges, ``FANOUT`` neighbours at a time.

    Nodes are ``archive, node, start, end, hash``. A record's node hashes its offset and length
    with its content's hash. Trees that will be compared need the same ``depth``; by default it
    is what the largest archive needs.
    """
    spot = F.concat_ws(",", "offset", "length", F.hex("hash"))
    level = reliable_checkpoint(records.select("archive", F.col("position").alias("node"), F.col("offset").alias("start"),
                                               (F.col("offset") + F.col("length")).alias("end"), F.sha2(spot, 256).alias("hash")), "merkle")
    levels = [level]
    if depth is None:
        depth = tree_depth(records)
    for _ in range(depth):
        parts = F.array_sort(F.collect_list(F.struct("node", "hash")))  # FANOUT at most
        level = reliable_checkpoint(
            level.groupBy("archive", F.floor(F.col("node") / FANOUT).alias("node"))
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.sha2(F.array_join(F.transform(parts, lambda p: p["hash"]), ","), 256).alias("hash")), "merkle")
        levels.append(level)
    return MerkleTree(levels)


def tree_depth(*records: DataFrame) -> int:
    """The levels above the records that bring the largest archive to one root."""
    most = max((r.agg(F.max("position")).first()[0] or 0) for r in records)
    depth = 0
    while most >= FANOUT**depth:
        depth += 1
    return depth


def differing_nodes(first: MerkleTree, second: MerkleTree) -> DataFrame:
    """``archive, position`` where the records of two replicas differ in content or place.

    From the roots down, only children of nodes that differ are joined.
    """
    suspects = None
    for a, b in zip(reversed(first.levels), reversed(second.levels)):
        if suspects is not None:
            parent = F.floor(F.col("node") / FANOUT).alias("parent")
            above = suspects.select("archive", F.col("node").alias("parent"))
            a, b = (x.select("*", parent).join(above, ["archive", "parent"], "left_semi").drop("parent") for x in (a, b))
        x, y = a.alias("x"), b.alias("y")
        suspects = reliable_checkpoint(
            x.join(y, ["archive", "node"], "full").filter(~F.col("x.hash").eqNullSafe(F.col("y.hash"))).select("archive", "node"), "suspects")
    return suspects.withColumnRenamed("node", "position")


def name_damage(suspects: DataFrame, first: DataFrame, second: DataFrame) -> DataFrame:
    """What became of the records at ``suspects``; ``first`` and ``second`` are all records of the replicas.

    Records are paired by content first; equal ones of an archive pair off in order. Those left
    over are one ``changed`` record if they stand in the same place between paired ones. The others
    are ``missing`` in one replica. A pair whose offsets differ has ``moved``.
    """
    keys = ["archive", "position"]
    equal = Window.partitionBy("archive", "hash").orderBy("position")
    sides = [r.join(suspects, keys, "left_semi").select(
        "archive", "hash", F.row_number().over(equal).alias("copy"), F.col("position").alias(f"{side}_position"),
        F.col("offset").alias(f"{side}_start"), (F.col("offset") + F.col("length")).alias(f"{side}_end"))
        for side, r in (("first", first), ("second", second))]
    paired = reliable_checkpoint(sides[0].join(sides[1], ["archive", "hash", "copy"], "full").drop("hash", "copy"), "paired")
    shift = F.col("second_position") - F.col("first_position")  # null for what is left over
    place = F.col("first_position")
    order = Window.partitionBy("archive").orderBy("first_position")
    # records between suspects are alike in both replicas, so places there are not shifted
    after_gap = place != F.lag(place, 1, -2).over(order) + 1
    old = paired.filter(place.isNotNull()).withColumn("known", F.when(after_gap, F.coalesce(shift, F.lit(0))).otherwise(shift))
    old = old.withColumn("spot", place + F.last("known", True).over(order)).filter(shift.isNull())
    new = paired.filter(place.isNull()).withColumn("spot", F.col("second_position"))
    sides = [rows.select("archive", "spot", *(f"{side}_{c}" for c in ("position", "start", "end")))
             for side, rows in (("first", old), ("second", new))]
    moved = paired.filter(shift.isNotNull() & (F.col("first_start") != F.col("second_start"))).withColumn("damage", F.lit("moved"))
    damage = (F.when(F.col("first_position").isNull(), "missing in first").when(F.col("second_position").isNull(), "missing in second")
              .otherwise("changed"))
    others = sides[0].join(sides[1], ["archive", "spot"], "full").withColumn("damage", damage)
    return moved.unionByName(others.drop("spot")).select(
        "archive", F.coalesce("first_position", "second_position").alias("position"),
        "first_start", "first_end", "second_start", "second_end", "damage")


def audit(spark: SparkSession, files: DataFrame, first: str, second: str) -> DataFrame:
    """Records in which the archives of two folders differ: ``archive, position``, both offset ranges, ``damage``.

    ``position`` counts records in the first replica, or in the second for records that only it
    has; ``damage`` is explained at :func:`name_damage`. Equal replicas give no rows.
    """
    records = [reliable_checkpoint(hash_archives(spark, files.select("archive", "file").distinct(), f), "records")
               for f in (first, second)]
    depth = tree_depth(*records)
    return name_damage(differing_nodes(*(merkle_tree(r, depth) for r in records)), *records)
