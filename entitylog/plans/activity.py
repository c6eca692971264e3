"""Active entities over any span of days, from small daily summaries.

A summary is a sketch of the hrefs that changed on a day. Sketches can be merged, so summaries of a new batch are
added without reading the log, and a span of days is answered from its summaries alone. Estimates are
within about 2.5 % in nearly all cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylog.constants import STORE_TABLE_PREFIX
from entitylog.plans.store import EntityStore

SUMMARY_TABLE = f"{STORE_TABLE_PREFIX}daily_entities"
# Sketches have 2**14 registers, so at most about 16 KB for a type and day.
PRECISION = 14


def summarize_days(log: DataFrame) -> DataFrame:
    """``(entity_type, day, entities)``: a sketch of the hrefs with a version on that day."""
    return log.groupBy("entity_type", F.to_date("event_moment").alias("day")).agg(F.hll_sketch_agg("entity_href", PRECISION).alias("entities"))


def update_summaries(store: EntityStore, batch: DataFrame) -> None:
    """Bring the stored summaries up to date with a batch of new versions. A batch handed over twice changes nothing."""
    days = summarize_days(batch)
    if store.exists(SUMMARY_TABLE):
        both = store.table(SUMMARY_TABLE).unionByName(days)
        days = both.groupBy("entity_type", "day").agg(F.hll_union_agg("entities").alias("entities"))
    store.write_version(SUMMARY_TABLE, days)


def active_entities(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For every type and day up to its last: the estimated entities active on that day or the ``days - 1`` before, if any."""
    last = summaries.groupBy("entity_type").agg(F.max("day").alias("last"))
    reach = F.sequence("day", F.least(F.date_add("day", days - 1), "last"))
    spread = summaries.join(last, "entity_type").select("entity_type", F.explode(reach).alias("day"), "entities")
    merged = spread.groupBy("entity_type", "day").agg(F.hll_union_agg("entities").alias("entities"))
    return merged.select("entity_type", "day", F.hll_sketch_estimate("entities").cast("double").alias(f"active_{days}d"))
