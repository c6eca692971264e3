"""Business reports over the version log: spend per campaign, tickets per status and day, sources of versions and lost writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitylog.functions.json import number_field, strict_object, string_field
from entitylog.operators.versions import ENTITY_KEY, latest_state


def campaign_spend(latest: DataFrame) -> DataFrame:
    """Entities, clicks and spend per type, campaign and month of current ad statistics.

    Entities without a campaign name count nowhere; values that are no numbers add nothing.
    """
    fields = latest.select("entity_type", "event_moment", strict_object("entity_data").alias("_p"))
    rows = fields.select(
        "entity_type",
        string_field("_p", "campaign").alias("campaign"),
        F.trunc("event_moment", "month").alias("month"),
        number_field("_p", "clicks").alias("clicks"),
        number_field("_p", "spend").alias("spend"),
    ).where("campaign IS NOT NULL")
    none = F.lit(0.0)
    return rows.groupBy("entity_type", "campaign", "month").agg(
        F.count(F.lit(1)).alias("entities"),
        F.coalesce(F.sum("clicks"), none).alias("clicks"),
        F.coalesce(F.sum("spend"), none).alias("spend"),
    )


def status_by_day(log: DataFrame) -> DataFrame:
    """How many entities stood in each status at the end of every day: ``(day, status, entities)``.

    An entity's versions are first reduced to one per day, then to the days on which it entered and
    left a status. Only those changes are added up, and days without any repeat the count before.
    """
    dated = log.withColumn("day", F.to_date("event_moment"))
    last = F.lit(dated.agg(F.max("day")).first()[0]).cast("date")
    daily = latest_state(dated, key=(*ENTITY_KEY, "day")).select(*ENTITY_KEY, "day", strict_object("entity_data").alias("_p"))
    stays = daily.select(
        "day", string_field("_p", "status").alias("status"),
        F.lead("day").over(Window.partitionBy(*ENTITY_KEY).orderBy("day")).alias("left"))
    moves = stays.select("status", F.explode(F.array(
        F.struct("day", F.lit(1).alias("n")), F.struct(F.col("left").alias("day"), F.lit(-1).alias("n")))).alias("m"))
    changes = moves.where("m.day IS NOT NULL").groupBy("status", "m.day").agg(F.sum("m.n").alias("n"))
    by_day = Window.partitionBy("status").orderBy("day")
    counts = changes.select(
        "status", "day", F.sum("n").over(by_day).alias("entities"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last).alias("until"))
    return counts.where("entities > 0").select(F.explode(F.sequence("day", "until")).alias("day"), "status", "entities")


def version_sources(log: DataFrame, journal: DataFrame, fed: DataFrame, runs: DataFrame) -> DataFrame:
    """Which loads and feed responses brought each entity's versions, and which of them holds the newest.

    ``journal`` tells which load wrote which version, by the hash of its payload. ``fed`` holds
    versions that came from feeds, with ``load_id`` and ``response_id``. Versions that no
    load noted have a source of their own, with both NULL.
    """
    version = [*ENTITY_KEY, "event_moment"]
    stored = log.select(*version, F.sha2("entity_data", 256).alias("data_sha256")).distinct()
    noted = journal.select(*version, "data_sha256", "load_id").distinct()
    logged = stored.join(noted, [*version, "data_sha256"], "left").select(*version, "load_id", F.lit(None).cast("long").alias("response_id"))
    source = [*ENTITY_KEY, "load_id", "response_id"]
    moments = logged.unionByName(fed.select(*version, "load_id", "response_id")).distinct()
    sources = moments.groupBy(*source).agg(
        F.count(F.lit(1)).alias("moments"), F.min("event_moment").alias("first_moment"), F.max("event_moment").alias("last_moment"))
    newest = F.max("last_moment").over(Window.partitionBy(*ENTITY_KEY))
    return sources.withColumn("has_newest", F.col("last_moment") == newest).join(
        runs.select("load_id", "integration"), "load_id", "left"
    ).select(*source, "integration", "moments", "first_moment", "last_moment", "has_newest")


def lost_versions(log: DataFrame, journal: DataFrame) -> DataFrame:
    """Versions that loads noted but the log does not hold: ``(load_id, entity_type, entity_href, event_moment, data_sha256)``."""
    version = [*ENTITY_KEY, "event_moment", "data_sha256"]
    stored = log.select(*ENTITY_KEY, "event_moment", F.sha2("entity_data", 256).alias("data_sha256"))
    return journal.select("load_id", *version).distinct().join(stored, version, "left_anti")


def losing_loads(journal: DataFrame, lost: DataFrame, runs: DataFrame) -> DataFrame:
    """Per load with lost versions: how many it noted, how many of them are lost, and of how many entities."""
    noted = journal.select("load_id", *ENTITY_KEY, "event_moment", "data_sha256").distinct().groupBy("load_id").agg(
        F.count(F.lit(1)).alias("versions"))
    gone = lost.groupBy("load_id", *ENTITY_KEY).agg(F.count(F.lit(1)).alias("n")).groupBy("load_id").agg(
        F.sum("n").alias("lost"), F.count(F.lit(1)).alias("lost_entities"))
    return gone.join(noted, "load_id").join(runs.select("load_id", "integration"), "load_id", "left").select(
        "load_id", "integration", "versions", "lost", "lost_entities")
