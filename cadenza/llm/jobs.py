"""The corpus operators with production settings, as jobs over a folder of Parquet tables.

A folder holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Every
job reads whole tables and whole texts. Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names, which must be the same on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (attribution, contamination, importance, main_text, neighbours, packing, repetition, simhash,
                         token_store, toxicity, unigram, whitening)
from cadenza.llm.frames import fresh_name
from cadenza.session import work_dir

BYTE_TOKENIZER, WORD_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"
#: Directions that whitened embeddings keep.
COMPONENTS = 4
#: Texts with at least this probability count as toxic.
TOXIC = 0.3
#: Id that ends a document in stored token ids.
END_ID = 0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for tests: a quarter of all, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page, to build a corpus from: ``page_id, url, text, n_chars``."""
    pages = main_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def _toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    return toxicity.train_toxicity(docs, table(spark, folder, "labels"), usable=~held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is: ``doc_id, held_out, score, predicted``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, _toxicity_model(spark, docs, folder), output="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, fingerprint, component_id``."""
    return simhash.duplicate_groups(table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to shards, read them back and report ``doc_id, start, n_tokens, ids_crc32``."""
    import zlib

    store = token_store.write_tokens(table(spark, folder, "documents"), work_dir(spark, "tokens"),
                                     tokenizer(BYTE_TOKENIZER), end_id=END_ID)
    index = store.index(spark)
    read = token_store.read_documents(index, store.folder, lambda ids: (len(ids), zlib.crc32(ids.tobytes())),
                                      "n_tokens long, ids_crc32 long")
    return token_store.with_corpus_start(read, index).select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents resemble good text: ``doc_id, log_weight, key, kept``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = importance.train_importance(docs, table(spark, folder, "labels"))
    return importance.resample(docs, model).drop("text")


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of each document: ``doc_id, section, start, n_bytes, n_tokens``."""
    return attribution.section_tokens(table(spark, folder, "documents"), tokenizer(BYTE_TOKENIZER))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as unigram pieces: ``doc_id, piece_ids, restored``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return unigram.encode_pieces(docs, tokenizer(PIECE_MODEL)).drop("text")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings: ``vec_id, n_links, component_id, kept``."""
    return neighbours.near_duplicate_vectors(table(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items inside documents: ``doc_id, item_id, containment``."""
    return contamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in sequences for training: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    packed = packing.pack_documents(table(spark, folder, "documents"), tokenizer(WORD_TOKENIZER), end_id=END_ID)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings on their main directions: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``deviation`` is the squared distance from the mean, times the square of the number ``n`` of distinct vectors,
    so that it is a whole number; one that exceeds a long fails.
    """
    vectors = whitening.rounded_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    model = whitening.fit_whitening(vectors, components=COMPONENTS)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    n = F.lit(model.count).cast("long")
    off = F.zip_with("levels", F.lit([int(s) for s in model.sums]).cast("array<long>"), lambda x, s: n * x - s)
    shares = F.lit([float(v) / model.total for v in model.variances]).cast("array<double>")
    rows = (whitening.whiten(vectors, model)
            .withColumn("deviation", F.aggregate(off, F.lit(0).cast("long"), lambda total, d: total + d * d))
            .select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")))
    return rows.select("vec_id", (F.col("k") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                       F.get(shares, F.col("k")).alias("explained"), F.lit(model.error).alias("identity_error"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document: their number, the longest one, and digests of all runs and of the collapsed text.

    Columns: ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256``.
    """
    found = repetition.periodic_runs(docs.select("doc_id", "text")).withColumn("longest", repetition.longest_run())
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that don't resemble text of good quality."""
    scored = importance.resample(docs, importance.train_importance(docs, table(spark, folder, "labels")))
    return scored.filter(F.col(scored.columns[-1])).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are predicted to be toxic."""
    score = fresh_name(docs, "score")
    return toxicity.score_toxicity(docs, _toxicity_model(spark, docs, folder), output=score).filter(F.col(score) < TOXIC).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return contamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as unigram pieces in place of their text; new columns get free names."""
    ids, restored = (fresh_name(docs, n) for n in ("piece_ids", "restored"))
    return unigram.encode_pieces(docs, tokenizer(PIECE_MODEL), ids=ids, restored=restored).drop("text")
