"""Landed API responses: split bodies into records, and report on them.

A :class:`Feed` describes one body shape: where the records lie, which fields
hold their id and time, and how the time is written. A new API needs a
description and no code. Two feeds are described here:

* ``objects_by_date`` — an object whose ``objects_by_date`` maps
  ``yyyy-MM-dd`` days to arrays of records. A record's ``id`` is its href and
  id; the day (midnight UTC) is its event time.
* ``activity_list`` — a top-level array of records; ``activity_id`` is href
  and id, ``start_time`` (``yyyy-MM-ddTHH:mmZ``) the event time.

Bodies are parsed with declared schemas by Spark's JSON reader. A response
gives records only when its status is 200 and its body is strict JSON of its
feed's shape; elements that are not objects or lack their id or time are
skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitylog.functions.json import field_text, is_single_value_sql, sql_ident, sql_string, strict_object, string_field


@dataclass(frozen=True)
class Feed:
    """How the responses of one API are read.

    ``path`` holds the keys that lead from the top of a body to its records, none for
    a top-level array. Without a ``time_field`` the records lie in a map whose keys are their
    times. ``time_format`` is a Spark datetime pattern, read as UTC. ``entity_type``
    is the type the records become; by default each response names its own.
    """

    name: str
    path: tuple[str, ...]
    id_field: str
    time_field: str | None = None
    time_format: str = "yyyy-MM-dd"
    entity_type: str | None = None

    def schema(self, record: str = "string") -> str:
        """Schema of a body down to its records."""
        out = f"array<{record}>" if self.time_field else f"map<string, array<{record}>>"
        for key in reversed(self.path):
            out = f"struct<{sql_ident(key)}: {out}>"
        return out

    def records_sql(self, record: str = "string", options: str = "map('mode', 'PERMISSIVE')") -> str:
        """The array, or map of arrays, of a body's records."""
        return ".".join([f"from_json(body, {sql_string(self.schema(record))}, {options})", *map(sql_ident, self.path)])


FEEDS = (
    Feed("objects_by_date", ("objects_by_date",), "id"),
    Feed("activity_list", (), "activity_id", "start_time", "yyyy-MM-dd'T'HH:mm'Z'"),
)
STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'mode', 'PERMISSIVE')"


def _by_feed(feeds: Sequence[Feed], value: Callable[[Feed], Column | None], data_type: str) -> Column:
    """``value`` of the feed a row belongs to; NULL for other feeds and where it gives None."""
    out = F.lit(None).cast(data_type)
    for feed in feeds:
        found = value(feed)
        if found is not None:
            out = F.when(F.col("feed") == feed.name, found).otherwise(out)
    return out


def _unique_keys_sql(text: str, path: tuple[str, ...]) -> str:
    """Whether the objects along ``path`` repeat no key and hold strict JSON beside it.

    Each object is parsed once, to texts. A text that starts like an array or object but is none was a JSON string. One
    that repeats a key inside is looked up again by its JSON type, since a string may hold such text too.
    """
    key, e = sql_string(path[0]), f"e{len(path)}"
    inner = _unique_keys_sql(f"get(filter({e}, x -> x.key = {key}), 0).value", path[1:]) if path[1:] else "true"
    found = (
        f"size({e}) = size(array_distinct(transform({e}, x -> x.key))) AND forall({e}, x -> x.key = {key} OR x.value IS NULL "
        f"OR NOT x.value RLIKE '^[\\\\[{{]' OR try_parse_json(x.value) IS NOT NULL OR NOT coalesce({is_single_value_sql('x.value')}, false) "
        f"OR coalesce(schema_of_variant(element_at(from_json({text}, 'map<string, variant>', {STRICT}), x.key)) = 'STRING', false)) AND {inner}")
    return f"get(transform(array(map_entries(from_json({text}, 'map<string, string>', {STRICT}))), {e} -> {found}), 0)"


def _is_strict(feed: Feed) -> Column:
    """Whether ``body`` is strict JSON, at any size.

    A VARIANT holds one value of limited size, so the body is not turned into
    one as a whole: each record and each value beside the path to them is parsed on its own, and
    the keys above the records are checked for repeats.
    """
    checks = [is_single_value_sql("body"), f"{feed.records_sql('variant', STRICT)} IS NOT NULL"]
    if feed.path:
        checks.append(_unique_keys_sql("body", feed.path))
    if not feed.time_field:
        times = f"map_keys({feed.records_sql('variant', STRICT)})"
        checks[1] = f"get(transform(array({times}), t -> size(t) = size(array_distinct(t))), 0)"
    return F.expr(" AND ".join(f"({c})" for c in checks))


def flag_responses(responses: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Responses with ``ok`` (status 200), ``shaped`` (strict JSON of the feed's shape)
    and the parsed body: ``_timed`` (time → elements) or ``_listed`` (elements).

    Each body is parsed by the declared schema of its own feed only.
    """
    ok = F.col("status_code") == 200
    parsed = responses.withColumn("ok", ok).withColumn(
        "_timed", F.when(ok, _by_feed(feeds, lambda f: None if f.time_field else F.expr(f.records_sql()), "map<string, array<string>>"))
    ).withColumn(
        "_listed", F.when(ok, _by_feed(feeds, lambda f: F.expr(f.records_sql()) if f.time_field else None, "array<string>")))
    # The JSON reader takes an array for an object at the top.
    opens = _by_feed(feeds, lambda f: F.col("body").rlike(r"^\s*\{") if f.path or not f.time_field else F.lit(True), "boolean")
    shaped = opens & (F.col("_timed").isNotNull() | F.col("_listed").isNotNull()) & _by_feed(feeds, _is_strict, "boolean")
    return parsed.withColumn("shaped", F.col("ok") & F.coalesce(shaped, F.lit(False)))


def read_response_files(spark, path: str, feed: str, entity_type: str) -> DataFrame:
    """Landed response files (one JSON body per file) as response rows.

    Each file becomes one row of the responses table: ``response_id`` is a
    64-bit hash of the file path, ``status_code`` 200 and ``fetched_at`` the
    file's modification time. Files are read whole, in parallel, one per row.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.xxhash64("path").alias("response_id"),
        F.lit(None).cast("bigint").alias("load_id"),
        F.lit(feed).alias("feed"),
        F.lit(entity_type).alias("entity_type"),
        F.col("path").alias("request_url"),
        F.lit(200).alias("status_code"),
        F.col("modificationTime").alias("fetched_at"),
        F.decode("content", "UTF-8").alias("body"),
    )


def rejected_responses(responses: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Responses that give no records: failed statuses and unreadable bodies (bodies dropped)."""
    flagged = flag_responses(responses, feeds)
    return flagged.where(~F.col("shaped")).drop("ok", "shaped", "body", "_timed", "_listed")


def feed_records(responses: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """One row per record: ``(response_id, load_id, entity_type, entity_href, event_moment, record)``."""
    def readable(timed: bool) -> DataFrame:
        # Other feeds' responses are left out first, so that each body is checked once and not for both kinds.
        names = [f.name for f in feeds if bool(f.time_field) != timed]
        return flag_responses(responses.where(F.col("feed").isin(names)), feeds).where("shaped")

    source = ["response_id", "load_id", "feed", _by_feed(feeds, lambda f: F.lit(f.entity_type or None), "string").alias("own_type"), "entity_type"]
    timed = readable(True).where("_timed IS NOT NULL").select(*source, F.explode("_timed").alias("time", "items")).select(
        "response_id", "load_id", "feed", "own_type", "entity_type", "time", F.explode("items").alias("record"))
    listed = readable(False).where("_listed IS NOT NULL").select(*source, F.lit(None).cast("string").alias("time"), F.explode("_listed").alias("record"))
    # Exploded, so that each record is parsed once and not again for every condition on its fields.
    parsed = timed.unionByName(listed).select("*", F.explode(F.array(strict_object("record"))).alias("_p"))
    read = parsed.withColumn("entity_href", _by_feed(feeds, lambda f: field_text("_p", f.id_field), "string")).withColumn(
        "time", _by_feed(feeds, lambda f: string_field("_p", f.time_field) if f.time_field else F.col("time"), "string"))

    def moment(feed: Feed) -> Column:
        # Written back, the time must give the same text, so no lenient reading gets through.
        found = F.try_to_timestamp("time", F.lit(feed.time_format))
        return F.when(F.date_format(found, feed.time_format) == F.col("time"), found)

    return read.withColumn("event_moment", _by_feed(feeds, moment, "timestamp")).where(
        "_p IS NOT NULL AND entity_href IS NOT NULL AND event_moment IS NOT NULL"
    ).select("response_id", "load_id", F.coalesce("own_type", "entity_type").alias("entity_type"), "entity_href", "event_moment", "record")


def split_responses(responses: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """One row per record: ``(response_id, entity_type, entity_href, event_moment, record)``."""
    return feed_records(responses, feeds).drop("load_id")


def feed_envelopes(responses: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Envelope rows for every record of every readable response; no deduplication."""
    return split_responses(responses, feeds).select(
        "entity_href",
        F.col("entity_href").alias("entity_id"),
        "entity_type",
        F.col("record").alias("entity_data"),
        F.lit(None).cast("string").alias("event_type"),
        "event_moment",
    )


def response_health(responses: DataFrame) -> DataFrame:
    """Per feed: responses, failed, unreadable and empty responses, and records given."""
    flagged = flag_responses(responses)
    counts = split_responses(responses).groupBy("response_id").agg(F.count(F.lit(1)).alias("n"))
    per_response = flagged.join(counts, "response_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return per_response.groupBy("feed").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(~F.col("ok"), True)).alias("failed"),
        F.count(F.when(F.col("ok") & ~F.col("shaped"), True)).alias("unreadable"),
        F.count(F.when(F.col("shaped") & (F.col("n") == 0), True)).alias("empty"),
        F.sum("n").cast("bigint").alias("records"),
    )


def record_revisions(responses: DataFrame) -> DataFrame:
    """Records fetched more than once, and how many distinct contents they had.

    Contents are compared by JSON value: the record is re-serialized from its
    parsed form, which fixes key order, spacing and number spelling.
    """
    records = split_responses(responses).withColumn("canon", F.to_json(F.expr("try_parse_json(record)")))
    grouped = records.groupBy("entity_type", "entity_href").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.countDistinct("canon").alias("versions"),
        F.countDistinct("response_id").alias("responses"),
    )
    return grouped.where(F.col("fetches") > 1)
