"""Near-duplicate documents by SimHash, joined with the generalised pigeonhole principle.

A document's fingerprint has 64 bits, each set if more than half of its word shingles' hashes
have it set. Two documents are linked if their fingerprints differ in at most ``max_bits`` bits.

The join splits the 64 bits into parts and gives each fingerprint a threshold per part: -1
(don't look), 0 (equal) or 1 (one bit may differ). If the thresholds sum to
``max_bits - parts + 1``, every fingerprint within ``max_bits`` agrees with it in some part
within that part's threshold. Correlated bits share a part, and a dynamic program picks the
thresholds with the fewest candidates, as estimated from a sample of fingerprints: crowded
values are then looked up by few. Sample and parts only steer the cost; the links are complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from cadenza.llm.components import connected_components, forest
from cadenza.llm.frames import append_columns, bounded_sample, fresh_name
from cadenza.session import reliable_checkpoint

BITS = 64
HASH_SEED = 42
#: Fingerprints from which the parts and the candidate counts are estimated.
SAMPLE = 16_384
#: Indexed fingerprints of one part value that a task compares at a time; more are split.
BLOCK = 8_192
#: Cost of a lookup, in candidates.
LOOKUP_COST = 4.0
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str, words: int = 3) -> int:
    """The SimHash of one text: see :func:`fingerprints`."""
    return int(_fingerprints([text], words)[0])


def _shingle_hashes(text: str, words: int) -> list[int]:
    tokens = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space
    if not tokens:
        return []
    joined, digest = b" ".join(tokens), xxhash.xxh64_intdigest
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    return [digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[min(words, len(tokens)) - 1:].tolist())]


def _fingerprints(texts: list[str], words: int) -> np.ndarray:
    prints = np.zeros(len(texts), np.uint64)
    for k, text in enumerate(texts):
        hashes = np.array(_shingle_hashes(text, words), np.uint64)
        if len(hashes):
            ones = np.zeros(BITS, np.int64)
            for at in range(0, len(hashes), 1 << 14):
                bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                ones += bits.sum(axis=0, dtype=np.uint16)
            prints[k] = np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0]
    return prints


def fingerprints(docs: DataFrame, text: str = "text", output: str = "fingerprint", words: int = 3) -> DataFrame:
    """Add the 64-bit SimHash of ``text`` as a long.

    Texts are lower-cased (A-Z) and split at ASCII white space; shingles of ``words`` words,
    repeats included, are hashed with XXH64. A text with fewer words is one shingle; a null
    text or one without words has fingerprint 0.
    """
    def compute():
        return lambda column: [pa.array(_fingerprints([t or "" for t in column.to_pylist()], words).view(np.int64))]

    return append_columns(docs, text, [StructField(output, LongType())], compute)


@dataclass(frozen=True)
class Layout:
    """How fingerprints are split, and what a sample says about each part's values."""

    masks: list[int]
    total: int  # the sum of a fingerprint's thresholds
    values: list[np.ndarray]  # sorted, for each part
    counts: list[np.ndarray]  # estimated fingerprints that have them
    rare: list[float]  # the same for values that the sample lacks


def plan_layout(sample: np.ndarray, rows: int, max_bits: int) -> Layout:
    """Parts of correlated bits, as many as make the fewest expected lookups and candidates."""
    def cost(parts: int) -> float:
        width, looser = BITS / parts, max_bits - parts + 1
        return parts * (LOOKUP_COST + rows / 2**width) + looser * width * (LOOKUP_COST + rows / 2**width)

    parts = min(range((max_bits + 2) // 2, max_bits + 2), key=cost)
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    spread = bits - bits.mean(axis=0) if len(bits) else np.zeros((1, BITS))
    norm = np.sqrt((spread**2).sum(axis=0)) + 1e-9
    alike = np.abs(spread.T @ spread) / np.outer(norm, norm)
    left, masks = list(range(BITS)), []
    for part in range(parts):
        chosen = [left.pop(0)]
        while len(chosen) < -(-(BITS - sum(m.bit_count() for m in masks)) // (parts - part)):
            chosen.append(left.pop(int(np.argmax(alike[np.ix_(chosen, left)].sum(axis=0)))))
        masks.append(sum(1 << b for b in chosen))
    scale = rows / max(1, len(sample))
    found = [np.unique(sample & np.uint64(m), return_counts=True) for m in masks]
    return Layout(masks, max_bits - parts + 1, [v for v, _ in found], [n * scale for _, n in found],
                  [max(1.0, rows / 2.0 ** m.bit_count()) for m in masks])


def _expected(layout: Layout, part: int, values: np.ndarray) -> np.ndarray:
    known, counts = layout.values[part], layout.counts[part]
    if not len(known):
        return np.full(values.shape, layout.rare[part])
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, counts[at], layout.rare[part])


def _near(values: np.ndarray, mask: int) -> np.ndarray:
    """For each value, those that differ from it in one bit of the mask."""
    return values[:, None] ^ np.array([1 << b for b in range(BITS) if mask >> b & 1], np.uint64)[None, :]


def allot(layout: Layout, prints: np.ndarray) -> np.ndarray:
    """Thresholds (-1, 0 or 1) per fingerprint and part, of the layout's sum, with the least cost."""
    n, parts = len(prints), len(layout.masks)
    best = {0: np.zeros(n)}
    steps: list[dict[int, np.ndarray]] = []
    for part, mask in enumerate(layout.masks):
        own = prints & np.uint64(mask)
        equal = LOOKUP_COST + _expected(layout, part, own)
        near = equal + (LOOKUP_COST + _expected(layout, part, _near(own, mask))).sum(axis=1)
        new, taken = {}, {}
        for total in range(-part - 1, part + 2):
            options = [(best[total - t] + c, t) for t, c in ((-1, 0.0), (0, equal), (1, near)) if total - t in best]
            if options:
                costs = np.stack([c for c, _ in options])
                pick = costs.argmin(axis=0)
                new[total], taken[total] = costs.min(axis=0), np.array([t for _, t in options])[pick]
        best = new
        steps.append(taken)
    out = np.zeros((n, parts), np.int64)
    left = np.full(n, layout.total)
    for part in range(parts - 1, -1, -1):
        for total, choice in steps[part].items():
            out[left == total, part] = choice[left == total]
        left = left - out[:, part]
    return out


def _mix(values: np.ndarray, salt) -> np.ndarray:
    """A 64-bit key for each value and salt; equal keys of others only add candidates."""
    z = values ^ (np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ z >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return z ^ z >> np.uint64(31)


def _entries(layout: Layout, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which fingerprints are stored (role 1), looked up (2), or both (3)."""
    out = []

    def add(part: int, values: np.ndarray, who: np.ndarray, role: np.ndarray) -> None:
        blocks = np.ceil(_expected(layout, part, values) / BLOCK).astype(np.int64)
        own = (_mix(who, 7) % np.maximum(blocks, 1).astype(np.uint64)).astype(np.int64)
        stored = role & 1 > 0
        out.append((_mix(values, part + 64 * own)[stored], who[stored], np.where(blocks > 1, 1, role)[stored]))
        ask = (role & 2 > 0) & ((blocks > 1) | ~stored)
        again = np.repeat(np.nonzero(ask)[0], np.maximum(blocks, 1)[ask])
        block = np.arange(len(again)) - np.repeat(np.cumsum(np.maximum(blocks, 1)[ask]) - np.maximum(blocks, 1)[ask], np.maximum(blocks, 1)[ask])
        out.append((_mix(values[again], part + 64 * block), who[again], np.full(len(again), 2)))

    thresholds = allot(layout, prints)
    for part, mask in enumerate(layout.masks):
        own = prints & np.uint64(mask)
        add(part, own, prints, np.where(thresholds[:, part] >= 0, 3, 1))
        loose = thresholds[:, part] == 1
        if loose.any():
            near = _near(own[loose], mask)
            add(part, near.ravel(), np.repeat(prints[loose], near.shape[1]), np.full(near.size, 2))
    keys, who, role = (np.concatenate(x) for x in zip(*out))
    return keys, who, role


def _verified(keys: np.ndarray, prints: np.ndarray, roles: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows that are sorted by key and hold every row of their keys."""
    stored, asking = np.nonzero(roles & 1)[0], np.nonzero(roles & 2)[0]
    low = np.searchsorted(keys[stored], keys[asking], "left")
    many = np.searchsorted(keys[stored], keys[asking], "right") - low
    done = np.cumsum(many)
    a, b, start = np.empty(0, np.uint64), np.empty(0, np.uint64), 0
    while start < len(asking):
        before = done[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(done, before + PAIRS_AT_ONCE)))
        n = many[start:end]
        x = np.repeat(prints[asking[start:end]], n)
        y = prints[stored[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[start:end], n)]]
        near = (np.bitwise_count(x ^ y) <= max_bits) & (x != y)
        if near.any():
            a, b = forest(np.concatenate([a, x[near]]), np.concatenate([b, y[near]]))
        start = end
    return a, b


def near_links(prints: DataFrame, column: str = "fingerprint", max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` of each other.

    Each task hands on a spanning forest of the pairs it verified, so a large group of near
    copies yields about one link per fingerprint; no connection is lost.
    """
    prints = prints.select(F.col(column).alias("p"))
    sample = np.array([r.p for r in bounded_sample(prints, SAMPLE).collect()], np.int64).view(np.uint64)
    layout = plan_layout(sample, prints.count(), max_bits)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, who, role = _entries(layout, batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(who.view(np.int64)),
                                              pa.array(role.astype(np.int32))], names=["key", "p", "role"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)]
        a, b = np.empty(0, np.uint64), np.empty(0, np.uint64)

        def join(rows) -> None:
            nonlocal a, b
            order = np.argsort(rows[0].view(np.uint64), kind="stable")
            x, y = _verified(rows[0].view(np.uint64)[order], rows[1].view(np.uint64)[order], rows[2][order], max_bits)
            a, b = forest(np.concatenate([a, x]), np.concatenate([b, y]))

        for batch in batches:
            rows = [np.concatenate([r, c.to_numpy()]) for r, c in zip(rest, batch.columns)]
            whole = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0  # the last key may go on
            join([r[:whole] for r in rows])
            rest = [r[whole:] for r in rows]
        join(rest)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    entries = prints.mapInArrow(emit, "key long, p long, role int")
    return entries.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def _labelled(docs: DataFrame, doc_id: str, text: str, words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The documents with columns ``print`` and ``row``, and for each print the first of its component."""
    row, name = fresh_name(docs, "row"), fresh_name(docs, "print")
    marked = reliable_checkpoint(
        fingerprints(docs, text, name, words).withColumn(row, F.monotonically_increasing_id()), "prints")
    first = F.min(F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"), F.col(row).alias("row")))
    prints = reliable_checkpoint(marked.groupBy(F.col(name).alias("p")).agg(first.alias("first")), "prints")
    groups = connected_components(near_links(prints, "p", max_bits))
    rooted = prints.join(groups, prints.p == groups.node, "left").select("p", "first", F.coalesce("root", "p").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("kept"))
    return marked, rooted.join(lowest, "root").select(F.col("p").alias(name), "kept")


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """Per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own included. Null
    texts count as empty. Repeated rows each get a row; ids that are null are passed over
    unless a whole component has no other.
    """
    marked, groups = _labelled(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "doc_id", "text",
                               words, max_bits)
    name = groups.columns[0]
    return marked.select("doc_id", name).join(groups, name).select(
        "doc_id", F.lower(F.lpad(F.hex(name), 16, "0")).alias("fingerprint"), F.col("kept.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3,
                         max_bits: int = 3) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Of rows that repeat that id, one stays.
    """
    marked, groups = _labelled(docs, doc_id, text, words, max_bits)
    row = marked.columns[-1]
    kept = groups.select(F.col("kept.row").alias(row)).distinct()
    return marked.join(kept, row, "left_semi").select(*docs.columns)
