"""Benchmark items that occur inside corpus documents, however long these are.

An item is found if a document holds at least a given share of its word shingles. Items are
partitioned by size, and each has a MinHash signature: its smallest shingle hashes, as many as
its partition's largest item can miss at that share, and one more. A document that holds the
item therefore has at least one hash of the signature, so none is overlooked, and a long
document costs a look at each of its shingles. What is found is verified on the words. Items
with fewer words than a shingle are looked up as sequences of their own length.

The benchmark is searched for in blocks of bounded size, each sent to all tasks; the documents
themselves are never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from cadenza.llm.frames import append_columns, fresh_name, partitions_for, texts_of
from cadenza.llm.word_hashes import joined, mix, word_hashes

WORDS, SHARE = 5, 0.8
#: Benchmark text in one block, in millions of bytes.
BLOCK_MB = 16
_FILTER_BITS = 22
HITS = ArrayType(StructType([StructField("item_id", LongType()), StructField("containment", DoubleType())]))
#: ASCII letters in lower case, digits and other scripts as they are; the rest separates words.
_PLAIN = bytes(b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or 48 <= b < 58 or b > 127 or b == 10 else 32 for b in range(256))


#: Characters of scripts that put no spaces between words; each counts as a word.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def spaced(text: str) -> str:
    """The text with blanks around each character of a script that has none between words."""
    return text if text.isascii() or max(text) < "\u0e00" else _UNSPACED.sub(r" \1 ", text)


def plain_words(text: str) -> list[bytes]:
    return spaced(text).encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def shingle_set(text: str, words: int) -> set[bytes]:
    """The distinct shingles of a text; one with fewer words is a single shingle."""
    tokens = plain_words(text)
    return {b" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))} if tokens else set()


def shingle_hashes(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each shingle of each text, repeats included, and the text's number."""
    data, at = joined([spaced(t) for t in texts])
    data = np.frombuffer(data.tobytes().translate(_PLAIN), np.uint8)
    starts, _, hashes = word_hashes(data)
    first = np.searchsorted(starts, at)
    n = np.diff(first)
    text = np.repeat(np.arange(len(texts)), n)
    place = np.arange(len(starts)) - np.repeat(first[:-1], n)
    size = np.repeat(np.minimum(n, words), n)
    opens = np.flatnonzero(place + size <= np.repeat(n, n))
    out = np.zeros(len(opens), np.uint64)
    for k in range(words):
        inside = k < size[opens]
        out[inside] = mix(out[inside] + hashes[opens[inside] + k])
    return out, text[opens]


@dataclass(frozen=True)
class ItemIndex:
    """Signatures of items: sorted hashes of ``words`` words, the items they point to, and a filter."""

    words: int
    ids: list[int]
    texts: list[str]
    hashes: np.ndarray
    items: np.ndarray
    present: np.ndarray

    @staticmethod
    def build(items: list[tuple[int, str]], words: int, share: float) -> ItemIndex:
        hashes, item = shingle_hashes([t for _, t in items], words)
        classes: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        order = np.argsort(item, kind="stable")
        for k, own in enumerate(np.split(hashes[order], np.cumsum(np.bincount(item, minlength=len(items)))[:-1])):
            own = np.unique(own)
            classes[len(own).bit_length()].append((k, own))
        found, to = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for members in classes.values():
            missed = int((1 - share) * max(len(own) for _, own in members) + 1e-9)
            for k, own in members:
                found.append(own[: missed + 1])
                to.append(np.full(len(found[-1]), k))
        found, to = np.concatenate(found), np.concatenate(to)
        order = np.argsort(found, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[found >> np.uint64(64 - _FILTER_BITS)] = True
        return ItemIndex(words, [i for i, _ in items], [t for _, t in items], found[order], to[order], present)

    @staticmethod
    def by_length(items: list[tuple[int, str]], words: int, share: float) -> list[ItemIndex]:
        """An index for shingles of ``words`` words, and one for each length that shorter items have."""
        lengths: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for item in items:
            lengths[min(words, len(plain_words(item[1])))].append(item)
        return [ItemIndex.build(some, n, share) for n, some in sorted(lengths.items()) if n]

    def candidates(self, texts: list[str]) -> list[tuple[int, int]]:
        """Pairs of text and item that share a signature hash."""
        hashes, text = shingle_hashes(texts, self.words)
        some = np.flatnonzero(self.present[hashes >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.hashes, hashes[some], "left")
        n = np.searchsorted(self.hashes, hashes[some], "right") - low
        item = self.items[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
        pairs = np.unique(np.stack([np.repeat(text[some], n), item], axis=1), axis=0)
        return [tuple(p) for p in pairs.tolist()]


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", output: str = "hits", words: int = WORDS, share: float = SHARE) -> DataFrame:
    """Add the benchmark items that each document holds: ``array<struct<item_id, containment>>``.

    ``containment`` is the share of the item's distinct shingles of ``words`` words that the
    document has; items with at least ``share`` are listed, by id. Case and punctuation don't
    count. Null or wordless texts and items match nothing. An item with fewer words than a shingle
    is found wherever the document has the same sequence of words. In scripts without spaces each
    character is a word. Repeated items are listed once.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).filter(
        F.col("id").isNotNull() & F.col("text").isNotNull()).distinct()
    blocks, parts = partitions_for(items, "text", BLOCK_MB), []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex.by_length([(r.id, r.text) for r in rows], words, share))
        parts.append(fresh_name(docs, f"{output}_{block}"))
        docs = append_columns(docs, text, [StructField(parts[-1], HITS)], lambda index=index: _finder(index.value, share))
    best = F.array_sort(F.flatten(F.array(*parts)))
    return docs.withColumn(output, best).drop(*parts)


def _finder(indexes: list[ItemIndex], share: float):
    known: dict[tuple[int, int], set[bytes]] = {}

    def find(column: pa.Array) -> list[pa.Array]:
        texts = texts_of(column)
        hits: list[dict[int, float]] = [{} for _ in texts]
        for index in indexes:
            last, own = -1, set()
            for k, item in index.candidates(texts):
                if k != last:
                    last, own = k, shingle_set(texts[k], index.words)
                wanted = known.get((index.words, item))
                if wanted is None:
                    wanted = known[index.words, item] = shingle_set(index.texts[item], index.words)
                part = len(wanted & own) / len(wanted)
                if part >= share:
                    hits[k][index.ids[item]] = max(part, hits[k].get(index.ids[item], 0.0))
        return [pa.array([[{"item_id": i, "containment": c} for i, c in sorted(h.items())] for h in hits],
                         pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))]

    return find


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and item found in it: ``doc_id, item_id, containment``."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return find_items(rows, benchmark).select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    hits = fresh_name(docs, "hits")
    return find_items(docs, benchmark, text, output=hits).filter(F.size(hits) == 0).drop(hits)
