"""Continuous ingestion with Structured Streaming.

Sources are folders where records or API responses land as Parquet files;
they are read with declared schemas. Each job drains what is available and
stops (``trigger(availableNow=True)``), or runs continuously with a
processing-time trigger. A checkpoint per sink records what was consumed, so
a restart resumes without gaps or duplicates.

Sinks:

* the version log — a Parquet file sink partitioned by type bucket. The file
  sink commits each micro-batch exactly once through its metadata log, so a
  replayed batch never adds rows twice. Read it back with ``spark.read``
  on the folder, which honours that metadata log. (A folder fed by this sink
  must not also receive batch appends.)
* an entity store's log (:func:`start_store_ingest`) — micro-batches join the table that
  batch loads append to and the entity views read. :func:`start_unique_ingest` also drops repeated deliveries.
* quarantine and rejected responses — file sinks of their own.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from entitylog.plans.store import BUCKET_COLUMN, LOG_SCHEMA, EntityStore, with_bucket
from entitylog.sources import feeds, incoming

FILES_PER_BUCKET = 4

INCOMING_SCHEMA = StructType(
    [
        StructField("load_id", LongType()),
        StructField("seq", LongType()),
        StructField("arrived_at", TimestampType()),
        StructField("entity_href", StringType()),
        StructField("entity_id", StringType()),
        StructField("entity_type", StringType()),
        StructField("entity_data", StringType()),
        StructField("event_moment_text", StringType()),
        StructField("event_type", StringType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("load_id", LongType()),
        StructField("feed", StringType()),
        StructField("entity_type", StringType()),
        StructField("request_url", StringType()),
        StructField("status_code", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming ingestion: source, sinks and checkpoints."""

    landing: str
    log: str
    rejects: str
    checkpoint: str


def read_landed(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int = 1000) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None, once: bool, name: str):
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.queryName(name) if name else writer
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")


def _gathered(rows: DataFrame) -> DataFrame:
    """Rows brought together by bucket, so that a micro-batch writes at most ``FILES_PER_BUCKET`` files into each."""
    return rows.repartition(BUCKET_COLUMN, F.pmod(F.xxhash64("entity_href", "event_moment"), F.lit(FILES_PER_BUCKET)))


def start_record_ingest(
    spark: SparkSession, paths: StreamPaths, once: bool = True, max_files_per_trigger: int = 1000
) -> list[StreamingQuery]:
    """Start the record ingestion: valid records to the log, refused ones to quarantine."""
    records = read_landed(spark, paths.landing, INCOMING_SCHEMA, max_files_per_trigger)
    valid = _gathered(with_bucket(incoming.valid_envelopes(records)))
    refused = incoming.quarantine(records)
    return [
        _file_sink(valid, paths.log, f"{paths.checkpoint}/log", [BUCKET_COLUMN], once, "").start(),
        _file_sink(refused, paths.rejects, f"{paths.checkpoint}/quarantine", None, once, "").start(),
    ]


def start_store_ingest(
    store: EntityStore, landing: str, rejects: str, checkpoint: str, once: bool = True, max_files_per_trigger: int = 1000
) -> list[StreamingQuery]:
    """Stream landed client records into the store's log, refused ones to ``rejects``.

    The entity views show new versions as soon as their micro-batch is in. A micro-batch
    replayed after a failure adds nothing, since it is known by checkpoint and number.
    """
    records = read_landed(store.spark, landing, INCOMING_SCHEMA, max_files_per_trigger)
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def append(batch: DataFrame, batch_id: int) -> None:
        store.append_once(batch, f"{stream}-{batch_id}")

    valid = incoming.valid_envelopes(records).writeStream.option("checkpointLocation", f"{checkpoint}/log").foreachBatch(append)
    valid = valid.trigger(availableNow=True) if once else valid.trigger(processingTime="30 seconds")
    return [valid.start(), _file_sink(incoming.quarantine(records), rejects, f"{checkpoint}/quarantine", None, once, "").start()]


def start_unique_ingest(
    store: EntityStore, landing: str, rejects: str, checkpoint: str, once: bool = True, max_files_per_trigger: int = 1000,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Stream landed client records into the store's log, each record once however often it is delivered.

    A record is known by its load and its number in it. Known records stay in the stream's state, so a delivery counts
    as a repeat however late it comes, and no record is dropped for being late. The state grows with the records. With
    ``forget_after``, such as ``"30 days"``, a record is forgotten that long after it arrived; records that land only after such
    a time are then dropped, since they could be repeats.
    Refused records go to ``rejects``, one folder a micro-batch. A micro-batch that runs again adds nothing.
    """
    records, record = read_landed(store.spark, landing, INCOMING_SCHEMA, max_files_per_trigger), ["load_id", "seq"]
    if forget_after:
        unique = records.withWatermark("arrived_at", forget_after).dropDuplicatesWithinWatermark(record)
    else:
        unique = records.dropDuplicates(record)
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # written twice, but looked up in the state once
        store.append_once(incoming.valid_envelopes(batch), f"{stream}-{batch_id}")
        incoming.quarantine(batch).write.mode("overwrite").parquet(f"{rejects}/batch={batch_id}")
        batch.unpersist()

    writer = unique.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")).start()


def start_feed_ingest(
    spark: SparkSession, paths: StreamPaths, once: bool = True, max_files_per_trigger: int = 1000
) -> list[StreamingQuery]:
    """Start the feed ingestion: records of readable responses to the log, others set aside."""
    responses = read_landed(spark, paths.landing, FEED_SCHEMA, max_files_per_trigger)
    records = _gathered(with_bucket(feeds.feed_envelopes(responses)))
    rejected = feeds.rejected_responses(responses)
    return [
        _file_sink(records, paths.log, f"{paths.checkpoint}/log", [BUCKET_COLUMN], once, "").start(),
        _file_sink(rejected, paths.rejects, f"{paths.checkpoint}/rejects", None, once, "").start(),
    ]


def drain(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to consume all input and stop; re-raise failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The stream-written log, envelope columns plus bucket."""
    return spark.read.schema(LOG_SCHEMA).parquet(folder)
