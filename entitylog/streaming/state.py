"""Current state and running counts kept fresh by Structured Streaming.

* :func:`start_latest_state` — a stateful aggregation keeps the newest version
  of every entity (``max`` over a struct in version order) in the RocksDB
  state store, with no watermark: a late, older version is still compared
  and never replaces a newer one, and nothing is dropped for lateness. Each
  micro-batch's changed entities are written to ``updates/batch=<id>``
  (overwritten on replay, so a retried batch cannot duplicate); readers take
  the newest version per entity over the latest compacted base and the
  updates after it (:func:`compact_latest_state`).
* :func:`start_upsert` — a stateless stream whose micro-batches are merged
  into the store's current state; the merge is idempotent, so
  replaying a batch after a restart changes nothing.
* :func:`start_running_counts` — complete-mode aggregates (bounded by types
  times hours) written whole per batch; readers take the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from entitylog.operators.versions import ENVELOPE_COLUMNS, envelope, latest_entity_state, latest_state
from entitylog.plans.store import ENVELOPE_SCHEMA
from entitylog.sources.incoming import valid_records

BATCH_COLUMN = "batch"


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")


def start_latest_state(versions: DataFrame, folder: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the newest version of every entity from a stream of envelopes."""
    state = latest_state(envelope(versions))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*ENVELOPE_COLUMNS).write.mode("overwrite").parquet(f"{folder}/updates/{BATCH_COLUMN}={batch_id}")

    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, once).start()


def _batch_dirs(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the complete ``<prefix>=n`` folders under ``folder``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix + "=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current state: the newest compacted base plus the updates written after it."""
    bases = _batch_dirs(spark, f"{folder}/base", "upto")
    upto = bases[-1] if bases else -1
    updates = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{folder}/updates")
    # The batch number is a partition column, so compacted batches are never read.
    recent = updates.where(F.col(BATCH_COLUMN) > upto).select(*ENVELOPE_COLUMNS)
    return latest_entity_state(recent.unionByName(_previous_base(spark, folder)))


def compact_latest_state(spark: SparkSession, folder: str) -> int | None:
    """Fold everything written so far into a new base snapshot; return the last batch it covers.

    Readers then combine that base with later updates only, so reading the
    state stays proportional to the state plus recent changes. Existing
    folders are left in place.
    """
    written = _batch_dirs(spark, f"{folder}/updates", BATCH_COLUMN)
    if not written:
        return None
    upto = written[-1]
    base = latest_entity_state(
        spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{folder}/updates").where(F.col(BATCH_COLUMN) <= upto)
        .select(*ENVELOPE_COLUMNS)
        .unionByName(_previous_base(spark, folder))
    )
    base.write.mode("overwrite").parquet(f"{folder}/base/upto={upto}")
    return upto


def _previous_base(spark: SparkSession, folder: str) -> DataFrame:
    bases = _batch_dirs(spark, f"{folder}/base", "upto")
    if not bases:
        return spark.createDataFrame([], ENVELOPE_SCHEMA)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{folder}/base/upto={bases[-1]}")


def start_upsert(
    batches: DataFrame, store, table: str, checkpoint: str, once: bool = True, fold_every: int = 100
) -> StreamingQuery:
    """Merge each micro-batch of envelopes into the store's current state ``table``.

    The merge (:meth:`EntityStore.merge_state`) adds only the newest versions of a
    micro-batch and is idempotent, so a micro-batch replayed after a
    restart changes nothing. Every ``fold_every`` micro-batches the changes are folded into the state.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge_state(table, batch)
        if batch_id % fold_every == fold_every - 1:
            store.fold_state(table)

    writer = envelope(batches).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, once).start()


def hourly_type_counts(records: DataFrame) -> DataFrame:
    """Valid client records per type and hour of arrival, from a stream or a table."""
    return valid_records(records).groupBy("entity_type", F.date_trunc("hour", "arrived_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"))


def first_arrivals(records: DataFrame) -> DataFrame:
    """When each type first arrived among valid client records, and how many came since."""
    return valid_records(records).groupBy("entity_type").agg(
        F.min("arrived_at").alias("first_arrived_at"), F.count(F.lit(1)).alias("records"))


def start_running_counts(aggregated: DataFrame, folder: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Write a complete-mode aggregate whole after every micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")

    writer = aggregated.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, once).start()


def read_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregate as of the newest batch that was written whole."""
    return spark.read.parquet(f"{folder}/{BATCH_COLUMN}={_batch_dirs(spark, folder, BATCH_COLUMN)[-1]}")
