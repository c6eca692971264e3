"""Entity versions: latest state, point-in-time state, history and merges.

The log keeps every version of every entity. An entity is identified by
``(entity_type, entity_href)``. Versions are ordered by *version order*:
greatest ``event_moment``, then greatest ``entity_data``, ``entity_id`` and
``event_type`` (binary string order, NULL lowest). Arrival order, replays and
batch boundaries never matter.

Picking the newest version is a grouped ``max`` over a struct in version
order. Spark plans it with a map-side partial aggregate, so even an entity
holding a third of the log is reduced to one row per input partition before
the shuffle: no task ever receives a hot entity's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitylog.constants import ENVELOPE_COLUMNS
from entitylog.functions.json import strict_object
from entitylog.operators import skew
from entitylog.plans.sizing import broadcast_if_small

# Merges broadcast the keys a batch touches up to this many entities.
MAX_BROADCAST_KEYS = 1_000_000
# Hot entities are cut by time and this many characters of the payload.
CUT_CHARACTERS = 256

ENTITY_KEY = ("entity_type", "entity_href")
# Fields that decide which version is newer, most significant first.
VERSION_ORDER = ("event_moment", "entity_data", "entity_id", "event_type")


def envelope(df: DataFrame) -> DataFrame:
    """Project the six envelope columns in their canonical order."""
    return df.select(*ENVELOPE_COLUMNS)


def version_desc(order: tuple[str, ...] = VERSION_ORDER) -> list[Column]:
    """Sort keys putting the newest version first (NULL lowest)."""
    return [F.col(c).desc_nulls_last() for c in order]


def version_asc(order: tuple[str, ...] = VERSION_ORDER) -> list[Column]:
    """Sort keys putting the oldest version first (NULL lowest)."""
    return [F.col(c).asc_nulls_first() for c in order]


def latest_state(
    log: DataFrame,
    key: tuple[str, ...] = ENTITY_KEY,
    order: tuple[str, ...] = VERSION_ORDER,
) -> DataFrame:
    """Newest whole version of each entity, all columns taken from one row.

    ``max(struct(...))`` compares the struct fields left to right with NULL
    lowest, which is exactly version order. Columns outside ``key`` and
    ``order`` ride along in the struct so they come from the winning row.
    """
    carried = [c for c in log.columns if c not in key and c not in order]
    winner = F.max(F.struct(*order, *carried)).alias("_newest")
    out = log.groupBy(*key).agg(winner)
    return out.select(*key, *[F.col("_newest")[c].alias(c) for c in (*order, *carried)])


def latest_entity_state(log: DataFrame) -> DataFrame:
    """Latest state of every entity of every type, in envelope columns."""
    return envelope(latest_state(envelope(log)))


def state_as_of(log: DataFrame, as_of) -> DataFrame:
    """State of every entity as it stood at ``as_of``: versions after it are ignored.

    The filter sits below the aggregate and reaches the Parquet scan.
    """
    return latest_entity_state(log.where(F.col("event_moment") <= F.lit(as_of).cast("timestamp")))


def changed_since(log: DataFrame, since, max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Latest state of the entities that have a version strictly after ``since``.

    An entity's newest version is after ``since`` exactly when any of its
    versions is, so the changed keys are found first with a filter that
    reaches the Parquet scan; when they are few, only their versions are
    aggregated (a broadcast semi-join keeps the log unshuffled). With many
    changed keys the plain aggregate-then-filter plan is used.
    """
    after = F.col("event_moment") > F.lit(since).cast("timestamp")
    changed = log.where(after).select(*ENTITY_KEY).distinct()
    n = changed.limit(max_broadcast_keys + 1).count()
    if n > max_broadcast_keys:
        return latest_entity_state(log).where(after)
    return latest_entity_state(log.join(F.broadcast(changed), list(ENTITY_KEY), "left_semi"))


def collapse_replays(log: DataFrame) -> DataFrame:
    """One row per distinct envelope: a batch loaded twice counts once."""
    return envelope(log).distinct()


def without_expired(log: DataFrame, cutoff) -> DataFrame:
    """The log without versions that were superseded at ``cutoff``.

    Rows after the cut-off stay, and of the earlier ones each entity's newest
    version, as often as it is stored. So every state from the cut-off on is unchanged.
    All columns of a version are part of the join key, so a hot entity's rows spread over all tasks.
    """
    before = F.coalesce(F.col("event_moment") <= F.lit(cutoff).cast("timestamp"), F.lit(False))
    kept = state_as_of(log, cutoff).alias("kept")
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"kept.{c}")) for c in ENVELOPE_COLUMNS]
    old = log.where(before).alias("old").join(kept, same, "left_semi")
    return log.where(~before).unionByName(old)


def version_history(
    log: DataFrame, hot_rows: int = skew.HOT_ROWS, slice_rows: int = skew.SLICE_ROWS, previous: bool = False
) -> DataFrame:
    """Number every distinct version of every entity and give its validity interval.

    Versions run oldest first; ``valid_to`` is the next version's moment, NULL
    for the newest, which is flagged ``is_latest``. Entities with more than
    ``hot_rows`` versions are numbered in slices (:mod:`skew`), so no
    task holds a hot entity's whole history, also if all its versions have one time. ``previous`` adds the column
    ``previous_data``, the payload of the version before.
    """
    key = list(ENTITY_KEY)
    # The beginning of a text never falls along the order of whole texts.
    order = [F.col("event_moment"), F.substring("entity_data", 1, CUT_CHARACTERS)]
    hot = skew.hot_entities(log, key, order, hot_rows, slice_rows)
    # Without hot entities, one shuffle by entity serves both the deduplication
    # (hash partitioning on a subset of its keys) and the window.
    distinct = envelope(log).repartition(*key).distinct() if hot is None else collapse_replays(log)
    sliced = skew.add_slices(distinct, key, order, hot)
    w = skew.slice_window(key).orderBy(*version_asc())
    hist = sliced.withColumn("_rn", F.row_number().over(w)).withColumn("_next", F.lead("event_moment").over(w))
    if previous:
        hist = hist.withColumn("_before", F.lag("entity_data").over(w))
    if hot is not None:
        newest = [F.max(F.struct(*VERSION_ORDER)).alias("_newest")] if previous else []
        summary = skew.slice_summary(
            sliced, key, [F.count(F.lit(1)).alias("_cnt"), F.min("event_moment").alias("_first"), *newest]
        )
        by_slice = Window.partitionBy(*key).orderBy(skew.SLICE)
        carry = summary.select(
            *key,
            skew.SLICE,
            F.sum("_cnt").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
            F.lead("_first").over(by_slice).alias("_next_first"),
            F.lead(skew.SLICE).over(by_slice).isNull().alias("_last_slice"),
            *[F.lag("_newest").over(by_slice)["entity_data"].alias("_carried") for _ in newest],
        )
        hist = skew.attach(hist, carry, key)
    else:
        hist = hist.select(
            "*",
            F.lit(None).cast("long").alias("_offset"),
            F.lit(None).cast("timestamp").alias("_next_first"),
            F.lit(None).cast("boolean").alias("_last_slice"),
            F.lit(None).cast("string").alias("_carried"),
        )
    # A slice's first version follows the last one of the slice before.
    before = F.when(F.col("_rn") == 1, F.col("_carried")).otherwise(F.col("_before")) if previous else None
    return hist.select(
        "entity_type",
        "entity_href",
        (F.col("_rn") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int").alias("version_no"),
        "entity_id",
        "entity_data",
        "event_type",
        F.col("event_moment").alias("valid_from"),
        F.coalesce(F.col("_next"), F.col("_next_first")).alias("valid_to"),
        (F.col("_next").isNull() & F.coalesce(F.col("_last_slice"), F.lit(True))).alias("is_latest"),
        *([before.alias("previous_data")] if previous else []),
    )


def merge_state(state: DataFrame, batch: DataFrame, broadcast_keys: bool | None = None) -> DataFrame:
    """Merge a batch of versions into a current-state table.

    Entities absent from the batch keep their row untouched; entities in the
    batch get the newest of their stored row and their batch rows, so a late,
    older version never replaces newer state and merging a batch twice
    changes nothing. The keys the batch touches are broadcast when small, so
    the stored state is never shuffled; ``broadcast_keys`` gives that decision
    when the caller already knows the batch's size, else it is checked here.
    """
    state = envelope(state)
    batch = envelope(batch)
    keys = batch.select(*ENTITY_KEY).distinct()
    if broadcast_keys is None:
        touched = broadcast_if_small(keys, MAX_BROADCAST_KEYS)
    else:
        touched = F.broadcast(keys) if broadcast_keys else keys
    untouched = state.join(touched, list(ENTITY_KEY), "left_anti")
    candidates = state.join(touched, list(ENTITY_KEY), "left_semi").unionByName(batch)
    return untouched.unionByName(latest_entity_state(candidates))


def key_changes(history: DataFrame) -> DataFrame:
    """For each version after the first, the top-level keys added, removed and changed.

    ``history`` is :func:`version_history` output with ``previous_data``.
    Values are compared as canonical JSON (keys sorted, numbers
    normalized). When either payload is not a strict JSON object the three
    lists are NULL.
    """
    pairs = history.where("version_no > 1").select(
        "entity_type",
        "entity_href",
        "version_no",
        "valid_from",
        strict_object("entity_data").alias("_new"),
        strict_object("previous_data").alias("_old"),
    )
    new_keys, old_keys = F.map_keys("_new"), F.map_keys("_old")
    changed = F.expr(
        "filter(array_intersect(map_keys(_new), map_keys(_old)), "
        "k -> to_json(element_at(_new, k)) <> to_json(element_at(_old, k)))"
    )
    both = F.col("_new").isNotNull() & F.col("_old").isNotNull()
    return pairs.select(
        "entity_type",
        "entity_href",
        "version_no",
        "valid_from",
        F.when(both, F.array_sort(F.array_except(new_keys, old_keys))).alias("added_keys"),
        F.when(both, F.array_sort(F.array_except(old_keys, new_keys))).alias("removed_keys"),
        F.when(both, F.array_sort(changed)).alias("changed_keys"),
    )
