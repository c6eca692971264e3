"""Load runs that are still incomplete when their time is up, found while records stream in.

A source announces how many records a load run will send. :func:`start_load_watch` counts the distinct
records of every load run as they arrive, and reports a load once a set time has passed since its start and records are
still missing. Time is taken from the records: the latest arrival seen so far is the present.

Records and load runs may land in any order. Repeated deliveries are dropped by a stateful operator and each record is
then joined with its load run, whichever of the two comes first; nothing expires, so no row is lost for
being late. Records of one load are spread over ``shards`` keys, so a very large load does not end up in one task. The state grows with
the records.

Only counts leave the stream: one row a micro-batch for each load that it touches, in ``counts/batch=<id>``, folded now and then
into ``base/upto=<id>``. A micro-batch that runs again overwrites its own folders, so a restart changes no count
and repeats no report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from entitylog.streaming.state import BATCH_COLUMN, _batch_dirs, _trigger

COUNTS = "load_id long, integration string, due_at timestamp, expected_rows long, received long, late long, last_arrival timestamp"
REPORT_COLUMNS = ["load_id", "integration", "due_at", "expected_rows", "received", "late"]


def arrivals(records: DataFrame, loads: DataFrame, allowance: str = "7 days", shards: int = 64) -> DataFrame:
    """One row for every load run that announced its size, and one for each distinct record of such a load.

    Rows of load runs have no ``arrived_at``. Works on streams and on tables.
    """
    announced = loads.where("load_id IS NOT NULL AND expected_rows IS NOT NULL").select(
        "load_id", "integration", (F.col("started_at") + F.expr(f"INTERVAL {allowance}")).alias("due_at"), F.col("expected_rows").cast("long"))
    shard = F.pmod(F.xxhash64("seq"), F.lit(shards)).cast("int")
    sent = records.select("load_id", "seq", "arrived_at").dropDuplicates(["load_id", "seq"]).withColumn("shard", shard)
    spread = announced.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    known = sent.join(spread, ["load_id", "shard"]).select(*announced.columns, "arrived_at")
    return known.unionByName(announced.withColumn("arrived_at", F.lit(None).cast("timestamp")))


def _added(counts: DataFrame) -> DataFrame:
    return counts.groupBy("load_id", "integration", "due_at", "expected_rows").agg(
        F.sum("received").alias("received"), F.sum("late").alias("late"), F.max("last_arrival").alias("last_arrival"))


def count_arrivals(rows: DataFrame) -> DataFrame:
    """Records of each load that came in time and late, from the rows of :func:`arrivals`."""
    in_time = F.col("arrived_at") <= F.col("due_at")
    return _added(rows.select(
        "load_id", "integration", "due_at", "expected_rows", F.when(in_time, 1).otherwise(0).alias("received"),
        F.when(~in_time, 1).otherwise(0).alias("late"), F.col("arrived_at").alias("last_arrival")))


def read_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of every announced load so far."""
    bases = _batch_dirs(spark, f"{folder}/base", "upto")
    counts = spark.read.schema(f"{COUNTS}, {BATCH_COLUMN} long").parquet(f"{folder}/counts")
    if not bases:
        return _added(counts)
    # The number of the micro-batch is a partition column, so folded ones are not read.
    recent = counts.where(F.col(BATCH_COLUMN) > bases[-1]).drop(BATCH_COLUMN)
    return _added(recent.unionByName(spark.read.schema(COUNTS).parquet(f"{folder}/base/upto={bases[-1]}")))


def start_load_watch(
    records: DataFrame, loads: DataFrame, folder: str, checkpoint: str, allowance: str = "7 days", once: bool = True,
    shards: int = 64, fold_every: int = 100,
) -> StreamingQuery:
    """Watch streams of records and load runs; report each load that is incomplete ``allowance`` after its start.

    Reports are in ``reports/batch=<id>`` under ``folder`` as soon as the micro-batch is done that passes the load's time, each load once.
    :func:`read_incomplete_loads` gives the counts as they are now. Keep ``allowance`` and ``shards`` as long as the checkpoint is used.
    """
    spark = records.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        count_arrivals(batch).write.mode("overwrite").parquet(f"{folder}/counts/{BATCH_COLUMN}={batch_id}")
        counts = read_load_counts(spark, folder)
        if batch_id % fold_every == fold_every - 1:
            counts.write.mode("overwrite").parquet(f"{folder}/base/upto={batch_id}")
            counts = read_load_counts(spark, folder)
        now = counts.agg(F.max("last_arrival")).first()[0]
        due = counts.where((F.col("due_at") <= F.lit(now).cast("timestamp")) & (F.col("expected_rows") > F.col("received"))).select(*REPORT_COLUMNS)
        if any(done < batch_id for done in _batch_dirs(spark, f"{folder}/reports", BATCH_COLUMN)):
            due = due.join(read_reports(spark, folder).where(F.col(BATCH_COLUMN) < batch_id).select("load_id"), "load_id", "left_anti")
        due.write.mode("overwrite").parquet(f"{folder}/reports/{BATCH_COLUMN}={batch_id}")

    writer = arrivals(records, loads, allowance, shards).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, once).start()


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every report as it was made, with the number of its micro-batch."""
    return spark.read.schema(f"{COUNTS}, {BATCH_COLUMN} long").parquet(f"{folder}/reports").select(*REPORT_COLUMNS, BATCH_COLUMN)


def read_incomplete_loads(spark: SparkSession, folder: str) -> DataFrame:
    """All loads with fewer records in time than announced, counting every load's time as up.

    ``late`` records came after the load's time; what is missing beyond them is lost.
    """
    return read_load_counts(spark, folder).where("expected_rows > received").select(*REPORT_COLUMNS)
