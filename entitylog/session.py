"""Session settings and shared work folders.

Jobs that write tables (stores, state, checkpoints) put them under the
cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``). Only a local session without that setting gets a
private temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app: str = "entitylog", shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the library expects: UTC, AQE on, no UI.

    ``master`` is set only when given, so a job started by ``spark-submit``
    keeps the cluster's master; ``shuffle_partitions`` likewise (AQE
    coalesces small shuffles either way).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Streaming state (one row per entity for the current-state stream) lives in
        # RocksDB, off the JVM heap; checkpoints write only the changes of a batch.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a fresh temporary folder, which is also
    set as its checkpoint folder; a cluster session without one is an error,
    since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="entitylog-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where it survives lost executors."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new shared folder and read back, for jobs that work in rounds.

    Spark then knows its size from its files. A checkpoint keeps the size estimated from all joins before it, a
    number whose digits double with every round until they fill the driver's memory.
    """
    path = work_dir(df.sparkSession, "round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def unique_namespace(prefix: str) -> str:
    """A fresh catalog namespace name, so runs never see each other's objects."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
