"""Publishing entity views.

For each type in the log, the columns come from its exemplar payload
(:mod:`entitylog.operators.schema`). A type that already has a view keeps it
with its frozen columns; a refresh drops the store's views first so every
type is published again with its current keys.

The listing of what was published is a DataFrame computed by Spark. Only
the per-type key lists of *new* views are collected to the driver, since
registering a view is a catalog call; they are metadata, bounded by the
number of types times the width of one payload.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylog.functions.json import scalar_text_sql, sql_ident, strict_object_sql, variant_key_sql
from entitylog.functions.naming import FIXED_COLUMNS, STORE_TABLE_PREFIX, VIEW_PREFIX, list_view_name_of, view_name, view_name_of
from entitylog.operators.schema import payload_lists, typed_table, view_columns
from entitylog.operators.versions import latest_entity_state
from entitylog.plans.store import EntityStore, keys_for_columns
from entitylog.session import stored
from entitylog.sources.feeds import Feed, feed_envelopes


def existing_entity_views(objects: DataFrame) -> DataFrame:
    """Entity views of a catalog listing: ``(entity_type, view_name, column_names)``."""
    return objects.where((F.col("kind") == "view") & F.col("entity_type").isNotNull()).select(
        "entity_type", F.col("object_name").alias("view_name"), "column_names"
    )


def plan_views(log: DataFrame, existing: DataFrame) -> DataFrame:
    """What a publish does per type in the log.

    Columns: ``entity_type``, ``view_name``, ``created``, ``column_names``,
    ``keys`` (payload keys behind the new columns).
    """
    fresh = view_columns(log).select(
        "entity_type",
        view_name("entity_type").alias("new_name"),
        F.concat(F.array(*[F.lit(c) for c in FIXED_COLUMNS]), F.col("columns")).alias("new_columns"),
        "keys",
    )
    old = existing.select(
        "entity_type", F.col("view_name").alias("old_name"), F.col("column_names").alias("old_columns")
    ).dropDuplicates(["entity_type"])
    joined = fresh.join(old, "entity_type", "left")
    created = F.col("old_name").isNull()
    return joined.select(
        "entity_type",
        F.when(created, F.col("new_name")).otherwise(F.col("old_name")).alias("view_name"),
        created.alias("created"),
        F.when(created, F.col("new_columns")).otherwise(F.col("old_columns")).alias("column_names"),
        F.when(created, F.col("keys")).alias("keys"),
    )


def register_views(store: EntityStore, plan: DataFrame) -> None:
    """Create the views a plan marks as new; existing views are left untouched."""
    new = plan.where("created").select("entity_type", "view_name", "column_names", "keys")
    # Rows arrive one partition at a time, however many views there are.
    for entity_type, name, columns, keys in new.toLocalIterator():
        store.create_entity_view(name, entity_type, list(keys or []), list(columns)[len(FIXED_COLUMNS):])


def publish(store: EntityStore, existing: DataFrame | None = None) -> DataFrame:
    """Rebuild the log layout, then create a view for every type that has none.

    ``existing`` lists the namespace's entity views with their frozen
    columns; by default they are read from the catalog. Returns ``(entity_type, view_name, created, column_names)``.
    """
    store.rebuild_layout()
    log = store.envelopes()
    plan = plan_views(log, store.entity_views() if existing is None else existing).cache()
    register_views(store, plan)
    return plan.drop("keys")


def load_feeds(store: EntityStore, responses: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Append the records of described feeds to the log and publish a view for every new type.

    The records are stored first, since an append reads its rows twice and would parse every body again.
    """
    store.append(stored(feed_envelopes(responses, feeds)))
    return publish(store)


def publish_lists(store: EntityStore) -> DataFrame:
    """Create a child view for every list key of every type's current payloads; return all list elements.

    The views read the log, so they show later versions too. The result comes
    from one pass over the current state, however many views there are.
    """
    elements = payload_lists(latest_entity_state(store.envelopes()))
    for entity_type, key in elements.select("entity_type", "list_key").distinct().toLocalIterator():
        store.create_list_view(list_view_name_of(entity_type, key), entity_type, key)
    return elements


def publish_typed(store: EntityStore, entity_type: str, columns: Mapping[str, str]) -> DataFrame:
    """Write a type's current state as a table with declared column types, replacing the table's last version.

    Unlike a view, the table holds its values in columns of their own, so a query reads only those that it names
    and parses no payload. ``columns`` is as in :func:`typed_table`.
    """
    name = f"{STORE_TABLE_PREFIX}typed_{view_name_of(entity_type).removeprefix(VIEW_PREFIX)}"
    store.write_version(name, typed_table(latest_entity_state(store.scan_type(entity_type)), columns))
    return store.table(name)


def publish_snapshot(store: EntityStore, view: str) -> DataFrame:
    """Store an entity view's current rows with parsed payloads and show them as ``<view>_snapshot``, with the same columns.

    Payloads are kept as VARIANT, which Parquet splits into a column for every usual key. A query on the snapshot reads only
    the keys that it names and parses no text, so it suits reports that read a large type often. The
    snapshot shows later versions only after it is published again.
    """
    found = store.entity_views().where(F.col("view_name") == view).first()
    if found is None:
        raise ValueError(f"no entity view {view}")
    table = f"{STORE_TABLE_PREFIX}parsed_{view.removeprefix(VIEW_PREFIX)}"
    payload = F.expr(f"CASE WHEN {strict_object_sql('entity_data')} IS NOT NULL THEN parse_json(entity_data) END")
    rows = latest_entity_state(store.scan_type(found.entity_type)).select(*FIXED_COLUMNS, payload.alias("payload"))
    store.write_version(table, rows)
    columns = found.column_names[len(FIXED_COLUMNS):]
    texts = [f"{scalar_text_sql(variant_key_sql('payload', k))} AS {sql_ident(c)}" for k, c in zip(keys_for_columns(columns), columns, strict=True)]
    store.spark.sql(f"CREATE OR REPLACE VIEW {store.qualified(view + '_snapshot')} AS SELECT {', '.join([*FIXED_COLUMNS, *texts])} FROM {store.qualified(table)}")
    return store.table(view + "_snapshot")


def refresh(store: EntityStore) -> DataFrame:
    """Drop the store's views, then publish every type in the log again."""
    store.reset(full_delete=False)
    log = store.envelopes()
    empty = log.sparkSession.createDataFrame([], "entity_type string, view_name string, column_names array<string>")
    plan = plan_views(log, empty).cache()
    register_views(store, plan)
    return plan.select("entity_type", "view_name", "column_names")
