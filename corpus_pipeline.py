"""From raw documents to token ids: filter, deduplicate, decontaminate, mask secrets, encode.

Every stage takes the documents that the one before kept. ``run`` writes each
stage's result to the shared checkpoint folder and reads it back, so that a later failure
does not repeat earlier work.

Documents are whole texts of any length. Python workers therefore get them in batches of at most about
``BATCH_BYTES``; Spark's usual 10,000 rows a batch would take hundreds of megabytes in every worker.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylog.llm import bpe, quality, secrets, similarity, templates
from entitylog.llm.frames import documents
from entitylog.session import work_dir
from entitylog.sources.tables import read_table

BATCH_BYTES = "4m"
BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` in a session that bounds the bytes of a batch; a bound that the session already has is kept."""
    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_KEY, None) is None:
            spark.conf.set(BATCH_KEY, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return bounded


@in_small_batches
def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_poor(docs, read_table(spark, sf_dir, "labels"))


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal or similar ones."""
    return similarity.keep_one(docs)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return templates.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


@in_small_batches
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` counted anew."""
    masked = secrets.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


@in_small_batches
def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return docs.select("doc_id", "lang", "source", bpe.encode(docs["text"]).alias("tokens")).withColumn("n_tokens", F.size("tokens"))


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("n-gram join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = documents(spark, sf_dir), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
