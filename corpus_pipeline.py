"""From raw documents to token ids: the corpus operators in sequence.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents, so a stage that fails can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import jobs
from cadenza.session import reliable_checkpoint

STAGES = [
    ("good text", jobs.keep_good_text),
    ("toxic documents", jobs.drop_toxic),
    ("near duplicates", jobs.drop_copies),
    ("benchmark leaks", jobs.drop_leaks),
    ("tokens", jobs.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir), "corpus")
    return docs
