"""Quality selection by importance resampling over hashed n-grams.

Two generative models, one of target text and one of all raw text, give each n-gram bucket a
probability. A document's importance weight is the mean log ratio of the two over its n-grams.
Gumbel top-k then samples as many documents as look like target text: each weight, divided by
a temperature, gets Gumbel noise from a hash of the document, and the k largest stay. That is
sampling without replacement in proportion to the tempered weights.

The n-grams are taken from a text's shape: letters, digits and signs by kind, runs of small
letters as one, and a mark where a word repeats the one before. Shapes carry over between
languages and need few labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from cadenza.llm.frames import append_columns, fresh_name, slices, texts_of
from cadenza.llm.word_hashes import joined, mix, word_hashes
from cadenza.session import reliable_checkpoint

BUCKET_BITS, LENGTH = 14, 5
#: Labelled documents that the target model and the cut are fitted on, of each label.
LABELLED_SAMPLE = 10_000
#: Pseudo-counts with which the target model starts from the raw one.
PRIOR = 100.0
#: Small beside the gap between clean and poor text, so noise only moves what lies at the cut.
TEMPERATURE = 0.02
#: Keys that the search for the k-th largest may leave for the Spark driver to sort.
LAST_KEYS = 5_000
_SHAPES = np.arange(256, dtype=np.uint8)
for _low, _high, _kind in ((97, 123, 97), (128, 256, 97), (65, 91, 65), (48, 58, 48)):
    _SHAPES[_low:_high] = _kind


def shape_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the texts' shapes, and the number of the text of each."""
    data, at = joined(texts)
    starts, _, words = word_hashes(data)
    shape = _SHAPES[data]
    again = starts[1:][words[1:] == words[:-1]]
    shape[again - 1] = ord("=")
    kept = np.concatenate([[True], (shape[1:] != shape[:-1]) | (shape[1:] != 97)])[: len(shape)]
    text = np.repeat(np.arange(len(texts)), np.diff(at))[kept]
    shape = shape[kept].astype(np.uint64)
    if len(shape) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    last = len(shape) - LENGTH + 1
    grams = sum(shape[k:last + k] << np.uint64(8 * k) for k in range(LENGTH))
    within = text[:last] == text[LENGTH - 1:]
    return (mix(grams) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)[within], text[:last][within]


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw probability for each bucket, and the weight that target text reaches."""

    ratios: np.ndarray
    cut: float

    def weights(self, texts: list[str]) -> np.ndarray:
        """Mean log ratio of each text; 0 for texts too short to tell."""
        grams, text = shape_grams(texts)
        n = np.bincount(text, minlength=len(texts))
        return np.bincount(text, self.ratios[grams], len(texts)) / np.maximum(n, 1)


def _counts(docs: DataFrame, text: str, label: str) -> tuple[np.ndarray, np.ndarray]:
    """N-grams per bucket in all documents, and in those whose label is 1."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in slices(batches):
            grams, of = shape_grams(texts_of(batch.column(0)))
            good = np.array([x == 1 for x in batch.column(1).to_pylist()], bool)
            found[0] += np.bincount(grams, minlength=found.shape[1])
            found[1] += np.bincount(grams[good[of]], minlength=found.shape[1])
        some = np.flatnonzero(found[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(f[some]) for f in found)], names=["bucket", "raw", "target"])

    rows = (docs.select(text, label).mapInArrow(count, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect())
    out = np.zeros((2, 1 << BUCKET_BITS))
    for bucket, raw, target in rows:
        out[:, bucket] = raw, target
    return out[0], out[1]


def train_importance(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     label: str = "quality") -> ImportanceModel:
    """Fit the raw model on all documents, the target model and the cut on labelled ones.

    At most ``LABELLED_SAMPLE`` labels of each kind are used, those whose ids have the smallest
    hashes. Without labels of both kinds every document counts as target text.
    """
    known = labels.filter(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
    known = known.groupBy(F.col(doc_id).alias("id")).agg(F.min(F.col(label).cast("int")).alias("label"))
    some = [known.filter(F.col("label") == v).orderBy(F.xxhash64("id"), "id").limit(LABELLED_SAMPLE) for v in (0, 1)]
    chosen = reliable_checkpoint(some[0].unionByName(some[1]), "labels")
    marked = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id", "left")
    raw, target = _counts(marked, "text", "label")
    base = (raw + 0.5) / (raw + 0.5).sum()
    ratios = np.log((target + PRIOR * base) / (target.sum() + PRIOR)) - np.log(base)
    rows = with_weights(marked.filter(F.col("label").isNotNull()).select("label", "text"),
                        ImportanceModel(ratios, 0.0), "text", "weight").select("label", "weight").collect()
    return ImportanceModel(ratios, _cut(np.array([r.weight for r in rows]), np.array([r.label for r in rows])))


def _cut(weights: np.ndarray, good: np.ndarray) -> float:
    """Between the two weights where the fewest shares of either label are on the wrong side."""
    if not len(good) or good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    good, weights = good[order] == 1, weights[order]
    wrong = np.cumsum(good) / good.sum() + 1 - np.cumsum(~good) / (~good).sum()  # if all up to here are rejected
    best = int(wrong.argmin())
    if best + 1 == len(weights):
        return float(weights[best])
    return float(weights[best] + weights[best + 1]) / 2


def with_weights(docs: DataFrame, model: ImportanceModel, text: str, output: str) -> DataFrame:
    """Add each document's log importance weight."""
    model = docs.sparkSession.sparkContext.broadcast(model)  # one ratio per bucket: 128 kB

    def compute():
        return lambda column: [pa.array(model.value.weights(texts_of(column)))]

    return append_columns(docs, text, [StructField(output, DoubleType())], compute)


def kth_largest(keys: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column of doubles, by narrowing its range with counts."""
    low, high = keys.agg(F.min(column), F.max(column)).first()
    above = 0  # keys over the range that is left
    while True:
        left = keys.filter(F.col(column).between(low, high))
        step = (high - low) / 1000
        if step == 0 or left.count() <= LAST_KEYS:
            values = [low] if step == 0 else sorted((r[0] for r in left.select(column).collect()), reverse=True)
            return values[min(len(values), k - above) - 1]
        slot = F.least(F.floor((F.col(column) - F.lit(low)) / F.lit(step)), F.lit(999))
        for row in left.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"), F.min(column).alias("low"),
                                                        F.max(column).alias("high")).orderBy(F.desc("slot")).collect():
            if above + row.n >= k:
                low, high = row.low, row.high
                break
            above += row.n


def resample(docs: DataFrame, model: ImportanceModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``log_weight``, ``key`` (with noise) and ``kept`` (among the k largest keys).

    k is the number of documents whose weight reaches the model's cut. Noise depends on id and
    text only, so a repeated run keeps the same documents, and rows that are equal share their
    fate. Null and empty texts have weight 0. New columns get free names; they are the last three.
    """
    weight, key, kept = (fresh_name(docs, n) for n in ("log_weight", "key", "kept"))
    uniform = (F.pmod(F.xxhash64(F.col(doc_id), F.col(text)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    scored = with_weights(docs, model, text, weight).withColumn(key, F.col(weight) / TEMPERATURE - F.log(-F.log(uniform)))
    keys = reliable_checkpoint(scored.select(F.col(weight).alias("weight"), F.col(key).alias("key")), "keys")
    k = keys.filter(F.col("weight") >= F.lit(model.cut)).count()
    least = kth_largest(keys, "key", k) if k else float("inf")
    return scored.withColumn(kept, F.col(key) >= F.lit(least))
