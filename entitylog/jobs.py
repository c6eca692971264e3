"""Runnable jobs over a folder of input tables.

Each job takes a Spark session and a folder holding the input tables as
``<name>.parquet`` and returns a DataFrame (nothing is collected). Jobs that
store data create a fresh store under the session's shared checkpoint
folder, so runs never interfere.

Inputs:

* ``entity_log`` — the version log (six envelope columns).
* ``incoming_records`` — client records before wrapping.
* ``feed_responses`` — landed API responses.
* ``load_runs`` — load runs and what the source announced.
* ``load_journal`` — what each load run says it wrote.
* ``personal_fields`` — fields to redact per type.
* ``catalog_objects`` — the store's namespace as it stands (tables, views
  with frozen columns, foreign objects).
* ``events``, ``orders``, ``customer`` — relational tables wrapped as entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylog.constants import FIXED_COLUMNS
from entitylog.functions.naming import view_name
from entitylog.operators import joins, people, privacy, profiles, reports, schema, versions
from entitylog.plans import activity
from entitylog.plans import publish as publishing
from entitylog.plans.export import export_table
from entitylog.plans.store import BUCKET_COLUMN, EntityStore, keys_for_columns, with_bucket
from entitylog.session import checkpointed, unique_namespace, work_dir
from entitylog.sources import feeds, incoming, shared
from entitylog.sources.tables import read_table

# Job parameters: the point-in-time moment, the incremental cut-off (both UTC),
# the cut-off for expiring old versions, the type read by the single-type scan, the published views read by the view
# jobs, and the event type of the flagship query.
AS_OF = "2024-07-01 00:00:00"
CHANGED_SINCE = "2024-12-01 00:00:00"
EXPIRE_BEFORE = "2024-07-01 00:00:00"
WINDOW = ("2024-06-03 00:00:00", "2024-06-10 00:00:00")
COMPARED_MOMENTS = ("2024-07-01", "2024-10-01")
SCANNED_TYPE = "ad_stat"
INVOICE_COLUMNS = {"number": "STRING", "amount": "DOUBLE", "currency": "STRING", "paid": "BOOLEAN", "due": "DATE"}
REQUESTED_CONTACTS = ("contacts/1", "contacts/2", "contacts/0")
AD_TYPES = ("ad-stat", "ad_stat", "Ad_stat")
TICKET_VIEW = "brv_ticket"
CONTACT_VIEW = "brv_contact"
EVENTS_PURCHASE = "purchase"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.envelope(read_table(spark, data_dir, "entity_log"))


def _store(spark: SparkSession, name: str) -> EntityStore:
    return EntityStore(spark, work_dir(spark, name), unique_namespace(name))


def _frozen_columns(spark: SparkSession, data_dir: str, view: str) -> list[str]:
    """Frozen payload columns of one view in the catalog listing (one row of metadata)."""
    rows = (
        read_table(spark, data_dir, "catalog_objects")
        .where(F.col("object_name") == view)
        .select("column_names")
        .limit(1)
        .collect()
    )
    cols = list(rows[0][0] or []) if rows else []
    return cols[len(FIXED_COLUMNS):]


# -- shared tables as entities ------------------------------------------------


def envelope_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events table as entity versions: each user an entity, props the payload."""
    return shared.events_envelopes(read_table(spark, data_dir, "events"))


def envelope_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders as versions of their customer's ``last_order`` entity, wide JSON payloads."""
    return shared.orders_envelopes(read_table(spark, data_dir, "orders"))


def latest_purchase_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest purchase, with its ``k`` property as a text column."""
    events = read_table(spark, data_dir, "events").where(F.col("event_type") == EVENTS_PURCHASE)
    env = shared.events_envelopes(events, null_payload=None)
    latest = versions.latest_state(env, order=("event_moment", "entity_data", "entity_id"))
    return schema.flatten(latest, ["k"])


def orders_latest_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest order, flattened to one text column per order field."""
    latest = versions.latest_state(envelope_orders(spark, data_dir), order=("event_moment", "entity_data", "entity_id"))
    return schema.flatten(latest, list(shared.ORDER_COLUMNS))


def customer_redacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with names hashed and balances blanked before loading."""
    customer = read_table(spark, data_dir, "customer").select(*shared.CUSTOMER_COLUMNS)
    return privacy.redact_columns(customer, ["c_name", "c_acctbal"])


def customer_last_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers joined with their latest order, as a query over two entity views would."""
    customers = shared.customer_envelopes(read_table(spark, data_dir, "customer"))
    latest_customers = versions.latest_state(customers, order=("event_moment", "entity_data", "entity_id"))
    cust_view = schema.flatten(latest_customers, ["c_name"])
    orders = orders_latest_per_customer(spark, data_dir)
    joined = cust_view.join(orders.select("entity_href", "o_orderkey", "o_totalprice"), "entity_href", "left")
    return joined.select("entity_href", "c_name", "o_orderkey", "o_totalprice")


def events_type_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """View columns of each event type, discovered from its recent payloads."""
    return schema.discover_keys(envelope_events(spark, data_dir))


# -- current state ---------------------------------------------------------------


def latest_entity_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole newest version of every entity of every type."""
    return versions.latest_entity_state(_log(spark, data_dir))


def entity_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity's state as it stood at mid-2024."""
    return versions.state_as_of(_log(spark, data_dir), AS_OF)


def entities_changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of the entities changed since December 2024, for incremental export."""
    return versions.changed_since(_log(spark, data_dir), CHANGED_SINCE)


def entity_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct version of every entity, numbered, with its validity interval."""
    return versions.version_history(_log(spark, data_dir))


def collapse_replayed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without exact replays."""
    return versions.collapse_replays(_log(spark, data_dir))


def latest_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current entities per type by the label of their latest version."""
    return profiles.latest_label_counts(latest_entity_state(spark, data_dir))


def upsert_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log's current state as a table, then merge the incoming batch into it."""
    store = _store(spark, "upsert")
    # Buckets are attached to the log rows (a one-column scan finds the types) and
    # carried through the aggregate as part of the key, which they depend on.
    log = with_bucket(_log(spark, data_dir))
    state = versions.latest_state(log, key=(*versions.ENTITY_KEY, BUCKET_COLUMN))
    store.create_state("brs_current_state", state)
    batch = incoming.valid_envelopes(read_table(spark, data_dir, "incoming_records"))
    store.merge_state("brs_current_state", batch)
    return versions.envelope(store.table("brs_current_state"))


# -- schema discovery and flattening ---------------------------------------------


def recent_versions_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type's 999 newest log rows, the sample view columns are discovered from."""
    s = schema.recent_sample(_log(spark, data_dir))
    return s.select(*versions.ENVELOPE_COLUMNS, "rank")


def richest_payload_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type's exemplar: the sampled payload with the most keys at any depth."""
    return schema.richest_payload(schema.recent_sample(_log(spark, data_dir)))


def payload_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key count of every stored payload, at every depth, on the text."""
    return schema.payload_key_counts(_log(spark, data_dir))


def discover_view_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type's top-level exemplar keys in document order."""
    return schema.discover_keys(_log(spark, data_dir))


def view_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each discovered key with its clash-free view column name."""
    return schema.view_column_names(_log(spark, data_dir))


def extract_payload_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload exploded to one row per top-level key, with kind and text."""
    return schema.extract_scalars(_log(spark, data_dir))


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contact version as a wide row, with the contact view's frozen columns."""
    columns = _frozen_columns(spark, data_dir, CONTACT_VIEW)
    log = _log(spark, data_dir).where(F.col("entity_type") == "contact")
    return schema.flatten(log, keys_for_columns(columns), columns)


def union_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level key ever seen per type, with how many log rows carry it."""
    return schema.union_keys(_log(spark, data_dir))


def key_presence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type and key over current entities: carried, and carried non-null."""
    return schema.key_presence(latest_entity_state(spark, data_dir))


def infer_view_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested Spark type for each discovered view key."""
    log = _log(spark, data_dir)
    return schema.infer_column_types(versions.latest_entity_state(log), schema.discover_keys(log))


def view_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns a fresh publish would add to or drop from each existing entity view."""
    views = read_table(spark, data_dir, "catalog_objects").where(
        (F.col("kind") == "view") & F.col("entity_type").isNotNull()
    )
    return schema.schema_drift(views, schema.fresh_view_columns(_log(spark, data_dir)))


def approx_value_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per discovered view key over current entities."""
    log = _log(spark, data_dir)
    return profiles.approx_value_cardinality(versions.latest_entity_state(log), schema.discover_keys(log))


# -- log reports -----------------------------------------------------------------


def busiest_entities_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, the five entities with the most stored versions."""
    return profiles.busiest_entities(_log(spark, data_dir), 5)


def versions_per_entity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, how many entities have one, two, three or more distinct versions."""
    return profiles.versions_histogram(_log(spark, data_dir))


def daily_type_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions and touched entities per type and day."""
    return profiles.daily_volume(_log(spark, data_dir))


def entity_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, entities and time range per type."""
    return profiles.type_profile(_log(spark, data_dir))


def replayed_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact replays per type."""
    return profiles.replay_report(_log(spark, data_dir))


def payload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable, non-object and empty payloads per type."""
    return profiles.payload_validation(_log(spark, data_dir))


def distinct_entity_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct entity types in the log."""
    return profiles.distinct_types(_log(spark, data_dir))


def type_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type with its storage bucket."""
    return profiles.type_buckets(_log(spark, data_dir))


def sha256_hrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct href with its SHA-256."""
    return profiles.href_digests(_log(spark, data_dir))


def view_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """A safe, distinct catalog view name for every type."""
    types = profiles.distinct_types(_log(spark, data_dir))
    return types.select("entity_type", view_name("entity_type").alias("view_name"))


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct entities per type."""
    return profiles.approx_distinct_entities(_log(spark, data_dir))


def approx_versions_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and p99 of versions per entity, per type."""
    return profiles.approx_versions_quantiles(_log(spark, data_dir))


# -- privacy ---------------------------------------------------------------------


def redact_personal_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored payload with its type's personal fields hashed or blanked."""
    rules = read_table(spark, data_dir, "personal_fields")
    return privacy.redact_payloads(_log(spark, data_dir), rules)


# -- client records ----------------------------------------------------------------


def parse_event_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incoming record's event time text read as a UTC timestamp."""
    recs = incoming.with_moment(read_table(spark, data_dir, "incoming_records"))
    return recs.select("load_id", "seq", "event_moment_text", "event_moment")


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming records that cannot become log rows, with the reason, stored as a table."""
    store = _store(spark, "quarantine")
    store.write_version("brs_quarantine", incoming.quarantine(read_table(spark, data_dir, "incoming_records")))
    return store.table("brs_quarantine")


def ingest_record_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the incoming records, quarantine the refused, append the rest to a new log."""
    store = _store(spark, "ingest")
    records = read_table(spark, data_dir, "incoming_records")
    store.write_version("brs_quarantine", incoming.quarantine(records))
    store.append(incoming.valid_envelopes(records))
    return store.envelopes()


def redact_then_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming records with personal fields redacted before anything is stored."""
    store = _store(spark, "redact_load")
    records = read_table(spark, data_dir, "incoming_records")
    rules = read_table(spark, data_dir, "personal_fields")
    redacted = privacy.redact_payloads(incoming.valid_records(records), rules).cache()
    # Payloads that cannot be redacted are set aside with their record's identity.
    unreadable = redacted.where(F.col("redaction") == "rejected").select(
        "load_id", "seq", "arrived_at", F.lit("unreadable_payload").alias("reason"))
    store.write_version("brs_quarantine", incoming.quarantine(records).unionByName(unreadable))
    store.append(versions.envelope(redacted.where(F.col("redaction") != "rejected")))
    redacted.unpersist()
    return store.envelopes()


def load_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run: newest time, rows, percent of announced rows and type count."""
    return incoming.load_status(
        read_table(spark, data_dir, "incoming_records"), read_table(spark, data_dir, "load_runs")
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run: received, repeated, quarantined and loaded records, against the announcement."""
    return incoming.reconciliation(
        read_table(spark, data_dir, "incoming_records"), read_table(spark, data_dir, "load_runs")
    )


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrived after a newer version of their entity."""
    return incoming.out_of_order(read_table(spark, data_dir, "incoming_records"))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated p50/p90/p99 arrival lag per type."""
    return incoming.arrival_lag_quantiles(read_table(spark, data_dir, "incoming_records"))


# -- feeds -----------------------------------------------------------------------


def split_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response body split into one row per record."""
    return feeds.split_responses(read_table(spark, data_dir, "feed_responses"))


def load_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses turned into envelopes and appended to a new log; bad responses set aside."""
    store = _store(spark, "feeds")
    responses = read_table(spark, data_dir, "feed_responses")
    store.write_version("brs_rejected_responses", feeds.rejected_responses(responses))
    store.append(feeds.feed_envelopes(responses))
    return store.envelopes()


def feed_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: failed, unreadable and empty responses, and records given."""
    return feeds.response_health(read_table(spark, data_dir, "feed_responses"))


def feed_record_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records fetched more than once, and whether their content changed."""
    return feeds.record_revisions(read_table(spark, data_dir, "feed_responses"))


# -- the store -------------------------------------------------------------------


def append_log_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log to a new store twice, then an empty batch; read the log back."""
    store = _store(spark, "append")
    log = _log(spark, data_dir)
    store.append(log)
    store.append(log)
    store.append(log.limit(0))
    return store.envelopes()


def partition_log_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log stored by type bucket, read back with its bucket column."""
    store = _store(spark, "partition")
    store.append(_log(spark, data_dir))
    return store.log()


def rebuild_log_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bucketed log rebuilt (twice) from itself into new files."""
    store = _store(spark, "rebuild")
    store.append(_log(spark, data_dir))
    store.rebuild_layout()
    store.rebuild_layout()
    return store.log()


def scan_entity_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full history of type ``ad_stat``, reading only its bucket."""
    store = _store(spark, "scan")
    store.append(_log(spark, data_dir))
    return store.scan_type(SCANNED_TYPE)


def scan_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """One week of versions of all types, read from a log kept in time order and loaded in two batches."""
    store = _store(spark, "window")
    # Rows of the second batch are no newer than those of the first.
    late = F.pmod(F.xxhash64("entity_href"), F.lit(2)) == 1
    for batch in (~late, late):
        store.append(_log(spark, data_dir).where(batch))
    return store.scan_window(*WINDOW)


def _restored_store(spark: SparkSession, data_dir: str, name: str) -> EntityStore:
    store = _store(spark, name)
    store.restore_objects(read_table(spark, data_dir, "catalog_objects"))
    store.append(_log(spark, data_dir))
    return store


def publish_entity_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view for every type lacking one; existing views keep their frozen columns."""
    store = _restored_store(spark, data_dir, "publish")
    existing = publishing.existing_entity_views(read_table(spark, data_dir, "catalog_objects"))
    return publishing.publish(store, existing)


def ticket_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published ticket view: latest tickets with the frozen payload columns."""
    store = _restored_store(spark, data_dir, "tickets")
    return store.table(TICKET_VIEW)


def ticket_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticket view read from a snapshot with parsed payloads, where a query reads only the keys it names."""
    return publishing.publish_snapshot(_restored_store(spark, data_dir, "snapshot"), TICKET_VIEW)


def refresh_entity_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the store's views and publish every type again with current keys."""
    store = _restored_store(spark, data_dir, "refresh")
    return publishing.refresh(store)


def reset_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects left after dropping the store's views, and after a full delete."""
    out = None
    for full in (False, True):
        store = _store(spark, "reset")
        store.restore_objects(read_table(spark, data_dir, "catalog_objects"))
        store.reset(full_delete=full)
        listed = store.objects().select(F.lit(full).alias("full_delete"), "object_name", "kind")
        out = listed if out is None else out.unionByName(listed)
    return out


def republish_grown_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a second publish does after new data was loaded: only new types get a view."""
    store = _store(spark, "republish")
    store.append(_log(spark, data_dir))
    publishing.publish(store)
    store.append(incoming.valid_envelopes(read_table(spark, data_dir, "incoming_records")))
    return publishing.publish(store)


def publish_list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lists inside current payloads published as child views; all their elements."""
    store = _store(spark, "lists")
    store.append(_log(spark, data_dir))
    return publishing.publish_lists(store)


def publish_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current invoices as a stored table with declared column types, and the values that did not fit."""
    store = _store(spark, "typed")
    store.append(_log(spark, data_dir))
    return publishing.publish_typed(store, "invoice", INVOICE_COLUMNS)


def expire_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored log after dropping versions that were superseded by mid-2024."""
    store = _store(spark, "expire")
    store.append(_log(spark, data_dir))
    store.expire(EXPIRE_BEFORE)
    return store.envelopes()


def run_store_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user's SQL over the published views and the log: tickets per status and type volumes."""
    store = _restored_store(spark, data_dir, "sql")
    query = (
        "SELECT t.status, count(*) AS tickets, "
        "(SELECT count(*) FROM brs_audit_partition WHERE entity_type = 'ticket') AS ticket_versions "
        "FROM brv_ticket t GROUP BY t.status"
    )
    return store.sql(query)


def query_views_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user's SQL that compares the ticket view at two moments: how many tickets went from which status to which."""
    store = _restored_store(spark, data_dir, "moments")
    store.create_moment_functions()
    then, now = (f"brv_ticket_as_of(TIMESTAMP '{moment}')" for moment in COMPARED_MOMENTS)
    return store.sql(
        "SELECT t.entity_href IS NOT NULL AS existed, t.status AS status_then, n.status AS status_now, count(*) AS tickets "
        f"FROM {now} n LEFT JOIN {then} t ON t.entity_href = n.entity_href GROUP BY ALL")


def export_log_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-copy the log into a warehouse table (here a Parquet table under the work folder)."""
    target = work_dir(spark, "warehouse") + "/entity_log"
    export_table(_log(spark, data_dir), target, fmt="parquet")
    return spark.read.parquet(target)


# -- business reports ------------------------------------------------------------


def campaign_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities, clicks and spend per ad campaign and month, from current ad statistics."""
    log = _log(spark, data_dir).where(F.col("entity_type").isin(*AD_TYPES))
    return reports.campaign_spend(versions.latest_entity_state(log))


def ticket_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tickets stood in each status at the end of every day."""
    log = _log(spark, data_dir).where(F.col("entity_type") == "ticket")
    return reports.status_by_day(log).withColumnRenamed("entities", "tickets")


def entity_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loads and feed responses that brought each entity's versions, and which holds the newest."""
    return reports.version_sources(
        _log(spark, data_dir), read_table(spark, data_dir, "load_journal"),
        feeds.feed_records(read_table(spark, data_dir, "feed_responses")), read_table(spark, data_dir, "load_runs"))


def late_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads that noted versions which never reached the log; the lost versions are stored as a table."""
    store, journal = _store(spark, "audit"), read_table(spark, data_dir, "load_journal")
    store.write_version("brs_lost_versions", reports.lost_versions(_log(spark, data_dir), journal))
    return reports.losing_loads(journal, store.table("brs_lost_versions"), read_table(spark, data_dir, "load_runs"))


def rolling_active_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated entities per type that changed within 30 days, for every day, from daily summaries of two batches."""
    store, log = _store(spark, "activity"), _log(spark, data_dir)
    late = F.pmod(F.xxhash64("entity_href", "event_moment"), F.lit(2)) == 1
    for batch in (~late, late):
        activity.update_summaries(store, log.where(batch))
    return activity.active_entities(store.table(activity.SUMMARY_TABLE))


def discover_view_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payload keys hold ids of which entity types, over current entities."""
    return joins.matching_keys(versions.latest_entity_state(_log(spark, data_dir)))


# -- persons ---------------------------------------------------------------------


def _people(log: DataFrame) -> DataFrame:
    of_persons = log.where(F.col("entity_type").isin(list(people.ADDRESS_PATHS)))
    return people.link_people(people.addresses(versions.latest_entity_state(of_persons)))


def link_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts, tickets and invoices that share email addresses, linked into persons."""
    return _people(_log(spark, data_dir))


def export_person_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored version of all entities of three requested contacts' persons, for data access requests."""
    store = _store(spark, "access")
    store.append(_log(spark, data_dir))
    requested = spark.createDataFrame([(href,) for href in REQUESTED_CONTACTS], "entity_href string")
    covered = checkpointed(people.covered_entities(_people(store.envelopes()), requested))
    found = store.scan_entities(covered).distinct().join(covered, list(versions.ENTITY_KEY))
    return found.select("requested_href", *versions.ENVELOPE_COLUMNS)


def erase_withdrawn_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored log after the personal fields of contacts without consent were redacted in their whole history."""
    store, rules = _store(spark, "erase"), read_table(spark, data_dir, "personal_fields")
    store.append(_log(spark, data_dir))
    withdrawn = checkpointed(privacy.without_consent(versions.latest_entity_state(store.scan_type("contact"))))
    store.replace_type("contact", lambda contacts: privacy.redact_entities(contacts, withdrawn, rules))
    return store.envelopes()


# -- reports of our own ----------------------------------------------------------

STALE_AFTER_DAYS = 90


def version_interval_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, approximate median and p90 time between consecutive versions of an entity."""
    return profiles.version_interval_quantiles(versions.version_history(_log(spark, data_dir)))


def stale_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current entities not updated in the 90 days before the log's newest version."""
    log = _log(spark, data_dir)
    newest = log.agg(F.max("event_moment")).collect()[0][0]
    return profiles.stale_entities(versions.latest_entity_state(log), newest, STALE_AFTER_DAYS)


def entity_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version after an entity's first: top-level keys added, removed and changed, for audit trails."""
    return versions.key_changes(versions.version_history(_log(spark, data_dir), previous=True))


def log_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and rows per bucket directory of a log loaded in batches, before and after a rebuild."""
    store = _store(spark, "layout")
    log = _log(spark, data_dir)
    for part in log.randomSplit([1.0, 1.0, 1.0], seed=7):
        store.append(part)
    before = store.layout().withColumn("stage", F.lit("before"))
    store.write_version("brs_layout_before", before)
    store.rebuild_layout()
    after = store.layout().withColumn("stage", F.lit("after"))
    report = store.table("brs_layout_before").unionByName(after)
    return report.select("stage", BUCKET_COLUMN, "files", "bytes", "rows")


def payload_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, approximate median and p99 payload bytes and the largest payload, for sizing."""
    return profiles.payload_size_quantiles(_log(spark, data_dir))


def shared_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business ids that several entities of one type carry, a data-quality check on the sources."""
    return profiles.shared_business_ids(_log(spark, data_dir))


def tied_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities with several distinct payloads at one event time, whose order only payload text decides."""
    return profiles.tied_versions(_log(spark, data_dir))


def view_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per existing entity view, the payload keys of current entities its frozen columns do not show."""
    views = read_table(spark, data_dir, "catalog_objects").where(
        (F.col("kind") == "view") & F.col("entity_type").isNotNull()
    ).select("object_name", "entity_type", "column_names")
    # Frozen column lists are catalog metadata (one short list per view). A view
    # without payload columns shows no key, so it keeps one row without any.
    shown_rows = [
        (name, entity_type, key)
        for name, entity_type, cols in views.collect()
        for key in keys_for_columns(list(cols or [])[len(FIXED_COLUMNS):]) or [None]
    ]
    shown = spark.createDataFrame(shown_rows, "object_name string, entity_type string, key_name string")
    presence = schema.key_presence(versions.latest_entity_state(_log(spark, data_dir)))
    return schema.hidden_keys(presence, shown)
