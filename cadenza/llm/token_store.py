"""Token ids of a corpus in shard files that give single documents at the cost of their size.

A shard is a sequence of independent zstandard frames, one per document, and a seek table in
the public "seekable" layout: a skippable frame that lists each frame's compressed and
uncompressed size and the low half of its content's XXH64, then the number of frames, a
descriptor byte and a magic number. A frame holds ids as little-endian unsigned 32-bit
integers. Plain zstandard tools can unpack a shard, too.

Spark sorts the documents by id and each task writes one shard. The index, a Parquet table
with one row per document, is committed with the tasks that succeeded and names their files,
so files of tasks that were lost or ran twice are never read.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.frames import partitions_for, slices, texts_of
from cadenza.llm.word_encoder import word_encoder

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: Text in one shard, in millions of bytes.
SHARD_MB = 32
INDEX_SCHEMA = "doc_id long, file string, shard int, frame int, n_tokens long"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """A file system that tasks can write to, and the folder's path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def seek_table(frames: list[tuple[int, int, int]]) -> bytes:
    """The table that ends a shard; frames: compressed size, size and checksum of each."""
    body = b"".join(struct.pack("<3I", *f) for f in frames) + struct.pack("<IBI", len(frames), 0x80, SEEKABLE)
    return struct.pack("<2I", SKIPPABLE, len(body)) + body


class ShardReader:
    """Documents of one shard by frame number, read and unpacked one by one."""

    def __init__(self, file):
        self.file, size = file, file.size()
        file.seek(size - 9)
        count, descriptor, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE or descriptor != 0x80:
            raise ValueError("not a shard with checksums and a seek table")
        file.seek(size - 9 - 12 * count)
        self.frames = np.frombuffer(file.read(12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.offsets = np.cumsum(self.frames[:, 0]) - self.frames[:, 0]
        #: Ids in the shard before each document.
        self.starts = (np.cumsum(self.frames[:, 1]) - self.frames[:, 1]) // 4

    def ids(self, frame: int) -> np.ndarray:
        packed, size, checksum = self.frames[frame].tolist()
        self.file.seek(int(self.offsets[frame]))
        data = zstandard.ZstdDecompressor().decompress(self.file.read(packed), max_output_size=size) if size else b""
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {frame} is damaged")
        return np.frombuffer(data, "<u4")


@dataclass(frozen=True)
class TokenStore:
    """A folder of shards and their index."""

    folder: str

    def index(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                 end_id: int | None = None, shard_mb: int = SHARD_MB) -> TokenStore:
    """Encode whole texts and write their ids to ``folder``, which must be new, by ascending id.

    ``end_id`` is appended to every document if given. Null texts count as empty; documents
    without an id come first; rows that repeat an id are documents of their own.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    shards = partitions_for(rows, "text", shard_mb)
    order = ["doc_id", F.xxhash64("text")]
    end = np.array([] if end_id is None else [end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        shard = task.partitionId()
        name = f"shard-{shard:06d}-{task.taskAttemptId()}.zst"
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        encoder, pack, frames = word_encoder(tokenizer_file), zstandard.ZstdCompressor(level=1), []
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in slices(batches):
                first, counts = len(frames), []
                for ids in encoder.encode(texts_of(batch.column(1))):
                    data = ids.astype("<u4", copy=False).tobytes() + end
                    packed = pack.compress(data)
                    out.write(packed)
                    frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
                    counts.append(len(data) // 4)
                n = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([name] * n, pa.string()), pa.array([shard] * n, pa.int32()),
                     pa.array(range(first, first + n), pa.int32()), pa.array(counts, pa.int64())],
                    names=["doc_id", "file", "shard", "frame", "n_tokens"])
            out.write(seek_table(frames))

    (rows.repartitionByRange(shards, *order).sortWithinPartitions(*order)
     .mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index"))
    return TokenStore(folder)


def read_documents(index: DataFrame, folder: str, summarise=None, schema: str = "ids array<int>") -> DataFrame:
    """The stored ids of the documents in ``index``, any selection of a store's index rows.

    Returns ``doc_id, shard, start`` (ids before the document in its shard) and the columns of
    ``schema``, which ``summarise(ids)`` gives as a tuple; by default the ids themselves. Only
    the documents' own frames are read and unpacked, and their checksums are verified.
    """
    names = [f.split()[0] for f in schema.split(",")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in slices(batches):
            found = []
            rows = zip(*(batch.column(c).to_pylist() for c in ("file", "shard", "frame", "doc_id")))
            for name, some in groupby(rows, key=lambda r: r[0]):
                with store.open_input_file(f"{path}/{name}") as file:
                    shard = ShardReader(file)
                    for _, number, frame, doc in some:
                        ids = shard.ids(frame)
                        values = summarise(ids) if summarise else (ids.astype(np.int32),)
                        found.append((doc, number, int(shard.starts[frame]), *values))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), types)], names=["doc_id", "shard", "start", *names])

    full = f"doc_id long, shard int, start long, {schema}"
    plain = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(), "array<int>": pa.list_(pa.int32())}
    types = [plain[f.split()[1]] for f in full.split(",")]
    return index.select("doc_id", "file", "shard", "frame").mapInArrow(read, full)


def with_corpus_start(read: DataFrame, index: DataFrame) -> DataFrame:
    """Turn ``start`` into the number of ids of all documents before, over all shards.

    The running sum is over one row per shard, which a broadcast then carries.
    """
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = shards.select("shard", F.coalesce(
        F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return read.join(F.broadcast(before), "shard").withColumn("start", F.col("start") + F.col("before")).drop("before")
