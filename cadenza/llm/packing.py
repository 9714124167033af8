"""Packs tokenised documents into as few sequences of one length as possible, for training.

Tasks encode whole texts and cut only documents that are longer than a sequence. How many pieces have each
length, at most one number per length, is all that deciding needs (:mod:`cadenza.llm.bins`). Every piece then finds its
sequence from its length and its rank among the pieces of that length. Ranks come from counts per task, so a
length that a third of all pieces share is never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.bins import Filling, pack_counts
from cadenza.llm.chunk_encoder import chunk_encoder
from cadenza.llm.frames import slices
from cadenza.session import reliable_checkpoint

SEQUENCE = 2048


def document_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE, end_id: int = 0,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of documents in pieces of at most ``capacity``: ``doc_id, piece, start, length, ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Each document ends with ``end_id``; a null text has no other.
    Rows that repeat an id are documents of their own. ``task`` and ``rank`` number the pieces of one length within a task.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = chunk_encoder(tokenizer_file), np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in slices(batches):
            ids, sizes = encoder.encode(batch.column(1))
            ids = np.insert(ids.astype("<u4", copy=False), np.cumsum(sizes), end_id)
            sizes = sizes + 1
            pieces = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(capacity, sizes[owner] - piece * capacity)
            ends = np.concatenate([[0], np.cumsum(length)])
            order = np.argsort(length, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order)) - np.searchsorted(length[order], length[order])
            rank += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            data = pa.Array.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(pa.array(owner)), "piece": piece.astype(np.int32), "start": piece * capacity,
                "length": length, "ids": data.cast(pa.binary()), "task": np.full(len(owner), task), "rank": rank})

    return rows.mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary, task long, rank long")


def _slots(fillings: list[Filling]) -> np.ndarray:
    """Where the pieces of each length go: length, first rank, pieces per sequence, first sequence, offset."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for items, times in fillings:
        offset = 0
        for length, each in items:
            first = taken.get(length, 0)
            rows.append((length, first, each, sequence, offset))
            taken[length] = first + each * times
            offset += each * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE, end_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack documents into sequences: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    See :func:`document_pieces` for the first columns and for odd rows. ``offset`` is the place of a piece in its sequence,
    which has no gaps. An empty table gives an empty result.
    """
    pieces = reliable_checkpoint(document_pieces(docs, tokenizer_file, capacity, end_id, doc_id, text), "pieces")
    counts = reliable_checkpoint(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "lengths")
    total = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(pack_counts(total, capacity))
    keys = slots[:, 0] << 44 | slots[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, number = length.to_numpy(), rank.to_numpy()
        slot = slots[np.searchsorted(keys, size << 44 | number, "right") - 1]
        among = number - slot[:, 1]
        return pd.DataFrame({"sequence_id": slot[:, 3] + among // slot[:, 2],
                             "offset": slot[:, 4] + among % slot[:, 2] * size})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = pieces.join(starts, ["task", "length"]).withColumn("at", place("length", F.col("rank") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "at.sequence_id", "at.offset")
