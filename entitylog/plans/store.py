"""The entity store: one partitioned version log plus one view per entity type.

Layout
------
All objects live in one catalog namespace (a Spark database):

* ``brs_audit_partition`` — the append-only version log, an external Parquet
  table partitioned by ``partition_entity_type``, the type bucket
  (:func:`entitylog.functions.hashing.type_bucket`). The bucket bounds the
  directory count at 4000 and keeps arbitrary type text out of paths; a read
  of one type prunes to one directory. Every file is sorted by time, with times that
  Parquet keeps statistics for, so a read of a time span skips the pages outside it. Bloom filters
  on the href let a lookup of single entities skip the files without them.
* ``brv_<type>`` — a catalog view per entity type: the latest version of each
  entity, with the payload keys discovered at creation as text columns. The
  view is SQL over the log table, so it sees later appends; its columns stay
  frozen until the view is dropped and published again.

Every write is a Spark job: rows never pass through the driver. The driver
only handles catalog metadata (type names and key lists).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from entitylog.constants import BUCKET_COLUMN, LOG_TABLE
from entitylog.functions.hashing import bucket_of, with_type_bucket
from entitylog.functions.json import scalar_text_sql, sql_ident, sql_string, strict_object_sql
from entitylog.functions.naming import FIXED_COLUMNS, STORE_TABLE_PREFIX, VIEW_PREFIX
from entitylog.operators.versions import ENVELOPE_COLUMNS, VERSION_ORDER, envelope, latest_entity_state, without_expired

ENVELOPE_SCHEMA = StructType(
    [
        StructField("entity_href", StringType()),
        StructField("entity_id", StringType()),
        StructField("entity_type", StringType()),
        StructField("entity_data", StringType()),
        StructField("event_type", StringType()),
        StructField("event_moment", TimestampType()),
    ]
)
# Parquet writer settings of the log, kept with the table so that every append uses them.
LOG_OPTIONS = {"parquet.bloom.filter.enabled#entity_href": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
# A lookup names up to this many entities in its filters; more are joined.
MAX_NAMED_ENTITIES = 10_000
LOG_SCHEMA = StructType(ENVELOPE_SCHEMA.fields + [StructField(BUCKET_COLUMN, LongType())])


def with_bucket(df: DataFrame) -> DataFrame:
    """Envelope rows plus their type bucket (see :func:`with_type_bucket`)."""
    return with_type_bucket(envelope(df), BUCKET_COLUMN).select(*ENVELOPE_COLUMNS, BUCKET_COLUMN)


def in_time_order(rows: DataFrame) -> DataFrame:
    """Log rows gathered by bucket, each file in the order of time."""
    return rows.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(BUCKET_COLUMN, "event_moment", "entity_href")


def entity_view_sql(log_table: str, entity_type: str, keys: list[str], columns: list[str], until: str = "") -> str:
    """SQL of an entity view: latest version per href, payload keys as text columns.

    ``until`` is SQL for a moment; versions after it are ignored.

    The type's bucket is a literal, so the scan prunes to one directory; the
    type equality then drops other types sharing that bucket. The payload is
    parsed once per winning row, after the newest version is chosen.
    """
    payload_cols = ",\n  ".join(
        scalar_text_sql(f"element_at(p, {sql_string(k)})") + f" AS {sql_ident(c)}"
        for k, c in zip(keys, columns)
    )
    select_payload = (",\n  " + payload_cols) if keys else ""
    return f"""
SELECT entity_href, entity_id, event_moment{select_payload}
FROM {_latest_of_type_sql(log_table, entity_type, until)}"""


def _latest_of_type_sql(log_table: str, entity_type: str, until: str = "") -> str:
    """Latest version per href of one type, with its payload as the map ``p``."""
    return f"""(
  SELECT entity_href, w.entity_id AS entity_id, w.event_moment AS event_moment,
         {strict_object_sql('w.entity_data')} AS p
  FROM (
    SELECT entity_href, max(struct(event_moment, entity_data, entity_id)) AS w
    FROM {log_table}
    WHERE {BUCKET_COLUMN} = {bucket_of(entity_type)} AND entity_type = {sql_string(entity_type)}{f" AND event_moment <= {until}" if until else ""}
    GROUP BY entity_href
  )
)"""


def list_view_sql(log_table: str, entity_type: str, key: str) -> str:
    """SQL of a child view: one row per element of the list under ``key`` in each latest payload."""
    return f"""
SELECT entity_href, CAST(pos + 1 AS INT) AS position, coalesce(to_json(item), 'null') AS element
FROM {_latest_of_type_sql(log_table, entity_type)}
LATERAL VIEW posexplode(try_cast(element_at(p, {sql_string(key)}) AS array<variant>)) items AS pos, item"""


def keys_for_columns(columns: list[str]) -> list[str]:
    """Payload keys behind frozen view columns (the inverse of the column naming rule).

    A number was added only where an earlier column differs in case alone, so
    ``phone_2`` after ``phone`` is a key of its own.
    """
    keys: list[str] = []
    seen: dict[str, str] = {}
    for column in columns:
        name = column
        base, _, suffix = name.rpartition("_")
        if suffix.isdigit() and int(suffix) >= 2 and seen.get(base.lower(), base) != base:
            name = base
        if name.lower().startswith("entity_") and name[7:].lower() in FIXED_COLUMNS:
            name = name[7:]
        keys.append(name)
        seen.setdefault(column.lower(), column)
    return keys


# The table function that shows a view at a moment is named after the view.
MOMENT_SUFFIX = "_as_of"
# The versions behind a current-state view are stored in a table named after it.
STATE_SUFFIX = "_versions"
# View property that holds the exact entity type.
TYPE_PROPERTY = "entitylog.type"


class EntityStore:
    """A namespace holding the version log and the entity views.

    ``root`` is a folder on storage every executor can reach; the log's
    Parquet files live under it. ``namespace`` is the catalog database.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "entity_store"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        # The catalog keeps names in lower case; these are the names as a listing wrote them.
        self._written: dict[str, str] = {}
        self._unlisted: set[str] = set()
        # Folders of the log that this object wrote; only these may be removed when rows are erased.
        self._made: set[str] = set()
        # Times in the default format have no statistics, so no read could skip by them.
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        # The namespace's own folder lives under the store root, on shared storage.
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_ident(namespace)} LOCATION {sql_string(self.root + '/_namespace')}"
        )

    # -- names ---------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"{sql_ident(self.namespace)}.{sql_ident(name)}"

    @property
    def log_table(self) -> str:
        return self.qualified(LOG_TABLE)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    # -- log -----------------------------------------------------------------
    def append(self, batch: DataFrame) -> int:
        """Append a batch of envelopes to the log, creating it on first use; return the rows written.

        No deduplication, update or delete: the log keeps every row. Rows are
        rebalanced by bucket before the write, so each bucket directory gets
        few, large files, sorted by time; adaptive execution splits a hot bucket over several
        tasks instead of one. An empty batch adds nothing. The row count is
        observed during the write itself, with no extra pass over the batch.
        """
        observed = Observation("append")
        rows = in_time_order(with_bucket(batch).observe(observed, F.count(F.lit(1)).alias("rows")))
        if self.exists(LOG_TABLE):
            # Unlike saveAsTable, this leaves buckets in the folders that an expiry moved them to.
            rows.write.insertInto(self.log_table)
        else:
            location = f"{self.root}/{LOG_TABLE}/{uuid.uuid4().hex}"
            self._made.add(location)
            rows.write.format("parquet").options(**LOG_OPTIONS).partitionBy(BUCKET_COLUMN).option("path", location).saveAsTable(self.log_table)
        self.spark.catalog.refreshTable(self.log_table)
        return int(observed.get.get("rows", 0))

    def append_once(self, batch: DataFrame, token: str) -> None:
        """Append a batch that may be handed over again after a failure, such as a stream's micro-batch.

        ``token`` names the batch. Its files are first written whole to a folder of their own,
        then moved into the log one by one. A repeated call finds the finished folder and
        moves only what is left there, so no row is added twice. Do not rebuild or expire
        the log while a load runs.
        """
        if not self.exists(LOG_TABLE):
            self._create_empty_log()
        pending = f"{self.root}/{LOG_TABLE}_pending/{token}"
        folder = next((str(s.getPath()) for s in self._list(pending) if self._list(f"{s.getPath()}/_SUCCESS")), None)
        if folder is None:
            folder = f"{pending}/{uuid.uuid4().hex}"
            in_time_order(with_bucket(batch)).write.format("parquet").options(**LOG_OPTIONS).partitionBy(BUCKET_COLUMN).save(folder)
        self._move_into_log(folder)

    def _list(self, path: str) -> list:
        """File states under a folder, or of a file itself; nothing if it does not exist."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return list(fs.listStatus(hpath)) if fs.exists(hpath) else []

    def _move_into_log(self, folder: str) -> None:
        """Move the Parquet files of a bucketed folder into the log's partitions."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path
        fs = hpath(folder).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        buckets = {row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.log_table}").collect()}
        for part in self._list(folder):
            bucket = part.getPath().getName()
            files = [f.getPath() for f in self._list(str(part.getPath())) if f.getPath().getName().endswith(".parquet")]
            if not part.isDirectory() or not files:
                continue
            spec = f"PARTITION ({BUCKET_COLUMN} = {bucket.partition('=')[2]})"
            if bucket not in buckets:
                self.spark.sql(f"ALTER TABLE {self.log_table} ADD {spec}")
            known = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.log_table} {spec}").where("col_name = 'Location'").first()
            target = hpath(known.data_type)
            fs.mkdirs(target)
            for file in files:
                if not fs.rename(file, hpath(target, file.getName())):
                    raise OSError(f"could not move {file} to {target}")
        self.spark.catalog.refreshTable(self.log_table)

    def expire(self, cutoff) -> None:
        """Drop versions that were superseded at ``cutoff`` (see :func:`without_expired`).

        The remaining rows are written to new files, then each bucket is pointed at its
        new folder. Every type lies in one bucket, so readers see a type as it was or as it is now.
        """
        if not self.exists(LOG_TABLE):
            return
        names = [row[0].partition("=")[2] for row in self.spark.sql(f"SHOW PARTITIONS {self.log_table}").collect()]
        location = f"{self.root}/{LOG_TABLE}/{uuid.uuid4().hex}"
        kept = in_time_order(without_expired(self.log(), cutoff))
        kept.write.format("parquet").options(**LOG_OPTIONS).partitionBy(BUCKET_COLUMN).save(location)
        # No entity disappears, so every bucket that held rows has a new folder.
        written = {s.getPath().getName().partition("=")[2] for s in self._list(location)}
        self._switch_partitions(LOG_TABLE, location, [int(n) for n in names if n in written and n.isdigit()])

    def replace_type(self, entity_type: str, change: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Replace all rows of one type in the log by ``change`` of them, and remove the replaced files.

        The type's bucket is written anew, with other types in it unchanged, and then switched in one step, so readers see
        the type as it was or as it is now. Files that an earlier run wrote are not removed but
        returned as a list of folders, for the caller to delete. Do not append to the log meanwhile.
        """
        if not self.exists(LOG_TABLE):
            return []
        bucket, of_type = bucket_of(entity_type), F.col("entity_type") == entity_type
        spec = f"PARTITION ({BUCKET_COLUMN} = {bucket})"
        if f"{BUCKET_COLUMN}={bucket}" not in {row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.log_table}").collect()}:
            return []
        old = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.log_table} {spec}").where("col_name = 'Location'").first().data_type
        rows = self.log().where(F.col(BUCKET_COLUMN) == bucket)
        changed = change(rows.where(of_type)).unionByName(rows.where(~of_type))
        location = f"{self.root}/{LOG_TABLE}/{uuid.uuid4().hex}"
        in_time_order(changed).write.format("parquet").options(**LOG_OPTIONS).partitionBy(BUCKET_COLUMN).save(location)
        self._switch_partitions(LOG_TABLE, location, [bucket])
        replaced = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
        files = replaced.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        made = {str(files.makeQualified(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder))) for folder in self._made}
        self._made.add(location)
        if str(files.makeQualified(replaced.getParent())) not in made:
            return [old]
        files.delete(replaced, True)
        return []

    def log_location(self) -> str | None:
        """Where the log's files are now (to re-attach them from another session)."""
        if not self.exists(LOG_TABLE):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.log_table}").collect()
        return next((r.data_type for r in rows if r.col_name == "Location"), None)

    def attach_log(self, location: str) -> None:
        """Register an existing bucketed log at ``location`` as this store's log.

        With a persistent catalog (a Hive metastore) tables and views outlive
        the session and this is not needed; with the in-memory catalog, a new
        session attaches the log it wrote before and publishes views again.
        """
        self._point_table(LOG_TABLE, LOG_SCHEMA, location, [BUCKET_COLUMN])

    def log(self) -> DataFrame:
        """The stored log with its bucket column."""
        if not self.exists(LOG_TABLE):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.table(self.log_table)

    def envelopes(self) -> DataFrame:
        """The stored log in envelope columns."""
        return envelope(self.log())

    def scan_type(self, entity_type: str) -> DataFrame:
        """Full history of one type; the bucket literal prunes to one directory."""
        log = self.log()
        return envelope(
            log.where((F.col(BUCKET_COLUMN) == F.lit(bucket_of(entity_type))) & (F.col("entity_type") == entity_type))
        )

    def scan_window(self, start, end) -> DataFrame:
        """All versions from ``start`` up to, but not at, ``end``; pages of the log outside the span are skipped."""
        moment = F.col("event_moment")
        return self.envelopes().where((moment >= F.lit(start).cast("timestamp")) & (moment < F.lit(end).cast("timestamp")))

    def scan_entities(self, entities: DataFrame) -> DataFrame:
        """All versions of the entities listed as ``(entity_type, entity_href)``.

        Only their types' buckets are read, and of these only the files and row groups that can hold
        one of them. Beyond ``MAX_NAMED_ENTITIES`` entities the log is joined with the list.
        """
        listed = entities.select("entity_type", "entity_href").distinct()
        named = listed.limit(MAX_NAMED_ENTITIES + 1).collect()
        if len(named) > MAX_NAMED_ENTITIES:
            return envelope(self.log().join(listed, ["entity_type", "entity_href"], "left_semi"))
        hrefs: dict[str, list[str]] = {}
        for entity_type, href in named:
            hrefs.setdefault(entity_type, []).append(href)
        found = F.lit(False)
        for entity_type, of_type in hrefs.items():
            found |= (F.col("entity_type") == entity_type) & F.col("entity_href").isin(of_type)
        return envelope(self.log().where(F.col(BUCKET_COLUMN).isin(sorted(map(bucket_of, hrefs)))).where(found))

    def layout(self) -> DataFrame:
        """Per bucket directory of the log: files, bytes and rows.

        Uses the file metadata Spark attaches to every row it scans, so no
        listing passes through the driver; the per-file step is one row per
        file.
        """
        files = self.log().select(
            BUCKET_COLUMN, F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size")
        ).groupBy(BUCKET_COLUMN, "_path").agg(F.max("_size").alias("_size"), F.count(F.lit(1)).alias("_rows"))
        return files.groupBy(BUCKET_COLUMN).agg(
            F.count(F.lit(1)).alias("files"), F.sum("_size").alias("bytes"), F.sum("_rows").alias("rows")
        )

    def rebuild_layout(self) -> None:
        """Re-derive the bucketed log into a new location, then switch the table to it.

        The table being read is never overwritten: the rebuild writes fresh
        files, then the catalog entry is pointed at them. Buckets are
        recomputed and files compacted; rows are unchanged. Rows are cut into ranges
        of bucket and time, so a hot bucket's files each hold a time span of their own.
        """
        if not self.exists(LOG_TABLE):
            return
        order = [BUCKET_COLUMN, "event_moment", "entity_href"]
        rebuilt = with_bucket(self.spark.table(self.log_table)).repartitionByRange(*order).sortWithinPartitions(*order)
        self.write_version(LOG_TABLE, rebuilt, [BUCKET_COLUMN])

    def write_version(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write ``df`` as a new version of table ``name`` and point the table at it.

        The previous version is never overwritten while it may be read; the
        catalog entry moves to the new files once they are complete.
        """
        location = f"{self.root}/{name}/{uuid.uuid4().hex}"
        self._made.add(location)
        writer = df.write.format("parquet").options(**(LOG_OPTIONS if name == LOG_TABLE else {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.mode("errorifexists").save(location)
        self._point_table(name, df.schema, location, partition_by or [])

    def _point_table(self, name: str, schema: StructType, location: str, partition_by: list[str]) -> None:
        """(Re)register table ``name`` over the Parquet files at ``location``."""
        columns = [f for f in schema.fields if f.name not in partition_by] + [
            f for f in schema.fields if f.name in partition_by
        ]
        ddl = ", ".join(f"{sql_ident(f.name)} {f.dataType.simpleString()}" for f in columns)
        parts = f" PARTITIONED BY ({', '.join(sql_ident(c) for c in partition_by)})" if partition_by else ""
        if self.exists(name):
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        kept = ", ".join(f"{sql_string(k)} {sql_string(v)}" for k, v in LOG_OPTIONS.items())
        options = f" OPTIONS ({kept})" if name == LOG_TABLE else ""
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({ddl}) USING parquet{options}{parts} LOCATION {sql_string(location)}"
        )
        if partition_by:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    # -- current state ---------------------------------------------------------
    def create_state(self, name: str, state: DataFrame) -> None:
        """Store a current state (one row per entity), partitioned by type bucket, and show it as the view ``name``.

        Behind the view lies a table of versions, ``<name>_versions``: the state as it was stored or last folded, and the
        changes merged since. The view takes each entity's newest version. A ``state`` that already has the bucket column
        is stored as it is.
        """
        rows = state if BUCKET_COLUMN in state.columns else with_bucket(state)
        self._write_state(name, rows)
        order = ", ".join(VERSION_ORDER)
        self.spark.sql(f"""
CREATE OR REPLACE VIEW {self.qualified(name)} AS
SELECT entity_href, w.entity_id, entity_type, w.entity_data, w.event_type, w.event_moment, {BUCKET_COLUMN}
FROM (SELECT entity_type, entity_href, {BUCKET_COLUMN}, max(struct({order})) AS w
      FROM {self.qualified(name + STATE_SUFFIX)} GROUP BY ALL)""")

    def _write_state(self, name: str, rows: DataFrame) -> None:
        rows = rows.select(*ENVELOPE_COLUMNS, BUCKET_COLUMN).hint("rebalance", BUCKET_COLUMN)
        self.write_version(name + STATE_SUFFIX, rows, [BUCKET_COLUMN])

    def merge_state(self, name: str, batch: DataFrame) -> None:
        """Merge a batch of versions into the current state ``name``.

        The newest version of each entity in the batch is added to the stored changes, so a merge writes no more than
        the batch and reads nothing else. A late, older version never replaces newer state, and merging a
        batch twice changes nothing.
        """
        changes = with_bucket(latest_entity_state(batch)).hint("rebalance", BUCKET_COLUMN)
        changes.write.insertInto(self.qualified(name + STATE_SUFFIX))
        self.spark.catalog.refreshTable(self.qualified(name + STATE_SUFFIX))

    def fold_state(self, name: str) -> None:
        """Reduce the state and its stored changes to one row per entity, so that reads stay in proportion to the state."""
        self._write_state(name, self.table(name))

    def _switch_partitions(self, name: str, location: str, buckets: list[int]) -> None:
        """Point the partitions of ``buckets`` at their folders under ``location``."""
        table = self.qualified(name)
        known = {row[0] for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        new = []
        for bucket in buckets:
            folder = sql_string(f"{location}/{BUCKET_COLUMN}={bucket}")
            if f"{BUCKET_COLUMN}={bucket}" in known:
                self.spark.sql(f"ALTER TABLE {table} PARTITION ({BUCKET_COLUMN}={bucket}) SET LOCATION {folder}")
            else:
                new.append(f"PARTITION ({BUCKET_COLUMN}={bucket}) LOCATION {folder}")
        if new:
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")
        self.spark.catalog.refreshTable(table)

    # -- views ---------------------------------------------------------------
    def create_entity_view(self, view_name: str, entity_type: str, keys: list[str], columns: list[str]) -> None:
        """Register a view of one type's latest state, unless one exists already."""
        body = entity_view_sql(self.log_table, entity_type, keys, columns)
        kept = f"TBLPROPERTIES ({sql_string(TYPE_PROPERTY)} = {sql_string(entity_type)})"
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(view_name)} {kept} AS {body}")

    def create_moment_functions(self) -> None:
        """For every entity view, a table function that gives the view as it stood at a moment.

        ``brv_ticket_as_of(TIMESTAMP '2024-07-01')`` has the columns of ``brv_ticket`` and can be used in :meth:`sql`
        like a table, also several times with different moments. Call this again after publishing new views.
        """
        for entity_type, view, columns in self.entity_views().toLocalIterator():
            payload = columns[len(FIXED_COLUMNS):]
            name = f"{view}{MOMENT_SUFFIX}"
            body = entity_view_sql(self.log_table, entity_type, keys_for_columns(payload), payload, f"{sql_ident(name)}.as_of_moment")
            returned = ", ".join(f"{sql_ident(c)} {'TIMESTAMP' if c == 'event_moment' else 'STRING'}" for c in columns)
            self.spark.sql(f"CREATE OR REPLACE FUNCTION {self.qualified(name)}(as_of_moment TIMESTAMP) RETURNS TABLE ({returned}) RETURN {body}")

    def create_list_view(self, view_name: str, entity_type: str, key: str) -> None:
        """Register a child view of one list key of a type, unless one exists already."""
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(view_name)} AS {list_view_sql(self.log_table, entity_type, key)}")

    def entity_views(self) -> DataFrame:
        """The entity views in the catalog: ``(entity_type, view_name, column_names)``."""
        rows = []
        for t in self.spark.catalog.listTables(self.namespace):
            if t.tableType == "VIEW" and not t.isTemporary:
                found = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(t.name)}").collect())
                if TYPE_PROPERTY in found:
                    rows.append((found[TYPE_PROPERTY], t.name, self.view_columns(t.name)))
        return self.spark.createDataFrame(rows, "entity_type string, view_name string, column_names array<string>")

    def objects(self) -> DataFrame:
        """The namespace's tables and views as ``(object_name, kind)``."""
        rows = [
            (self._written.get(t.name, t.name), "view" if t.tableType == "VIEW" else "table")
            for t in self.spark.catalog.listTables(self.namespace)
            if not t.isTemporary and t.name not in self._unlisted
        ]
        return self.spark.createDataFrame(rows, "object_name string, kind string")

    def view_columns(self, view_name: str) -> list[str]:
        return self.spark.table(self.qualified(view_name)).columns

    def reset(self, full_delete: bool = True) -> None:
        """Drop the store's entity views with their functions, and the log tables too when ``full_delete``.

        Matches the three-character prefixes ``brv`` (views) and ``brs``
        (tables) in this namespace only, case-sensitively; views are dropped
        before tables and nothing else is touched. Table files stay on storage.
        """
        listed = [t for t in self.spark.catalog.listTables(self.namespace) if not t.isTemporary]
        view_prefix, table_prefix = VIEW_PREFIX[:3], STORE_TABLE_PREFIX[:3]
        doomed = [t for t in listed if self._written.get(t.name, t.name).startswith(view_prefix)]
        if full_delete:
            doomed += [t for t in listed if self._written.get(t.name, t.name).startswith(table_prefix)]
        for t in sorted(doomed, key=lambda t: t.tableType != "VIEW"):
            kind = "VIEW" if t.tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} IF EXISTS {self.qualified(t.name)}")
        for (function,) in self.spark.sql(f"SHOW USER FUNCTIONS IN {sql_ident(self.namespace)}").collect():
            name = function.rpartition(".")[2]
            if name.startswith(view_prefix) and name.endswith(MOMENT_SUFFIX):
                self.spark.sql(f"DROP FUNCTION IF EXISTS {self.qualified(name)}")

    def restore_objects(self, objects: DataFrame) -> None:
        """Recreate the namespace described by a catalog listing.

        ``objects`` has ``object_name``, ``kind``, ``entity_type`` and
        ``column_names``: entity views are recreated over the log with their
        frozen columns, other objects as empty placeholders with their
        columns. Listings are catalog metadata, a few rows per type.
        """
        listed = objects.select("object_name", "kind", "entity_type", "column_names").collect()
        # Tables first: entity views read the log table.
        listed.sort(key=lambda row: row[1] == "view")
        self._written |= {row[0].lower(): row[0] for row in listed}
        if not self.exists(LOG_TABLE):
            self._create_empty_log()
            if LOG_TABLE not in self._written:
                self._unlisted.add(LOG_TABLE)  # only there for the views to read
        for row in listed:
            name, kind, entity_type, cols = row
            if self.exists(name):
                continue
            cols = list(cols or [])
            if kind == "view" and entity_type is not None:
                payload = cols[len(FIXED_COLUMNS):]
                self.create_entity_view(name, entity_type, keys_for_columns(payload), payload)
            elif kind == "view":
                select = ", ".join(f"CAST(NULL AS STRING) AS {sql_ident(c)}" for c in cols) or "1 AS placeholder"
                self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS SELECT {select} WHERE false")
            else:
                location = f"{self.root}/{name}/{uuid.uuid4().hex}"
                self._mkdirs(location)
                self._point_table(name, ENVELOPE_SCHEMA, location, [])

    def _mkdirs(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)

    def _create_empty_log(self) -> None:
        location = f"{self.root}/{LOG_TABLE}/{uuid.uuid4().hex}"
        self._mkdirs(location)
        self._point_table(LOG_TABLE, LOG_SCHEMA, location, [BUCKET_COLUMN])

    def sql(self, query: str, args: dict | None = None) -> DataFrame:
        """Run a user's SQL over the store's namespace and return the result.

        Unqualified names resolve in the store's namespace; names are resolved
        when the query is analyzed (at this call), after which the session's
        previous current database is restored.
        """
        previous = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.namespace)
        try:
            return self.spark.sql(query, args=args)
        finally:
            self.spark.catalog.setCurrentDatabase(previous)


__all__ = [
    "BUCKET_COLUMN",
    "ENVELOPE_COLUMNS",
    "ENVELOPE_SCHEMA",
    "EntityStore",
    "LOG_SCHEMA",
    "LOG_TABLE",
    "entity_view_sql",
    "keys_for_columns",
    "with_bucket",
]
