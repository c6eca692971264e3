"""Entities of different types that belong to one person, found by shared email addresses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylog.functions.json import sql_string, strict_object
from entitylog.operators.components import connected
from entitylog.operators.versions import ENTITY_KEY

# Where each type's payloads hold email addresses: a top-level key, or a key inside an object.
ADDRESS_PATHS: Mapping[str, Sequence[tuple[str, ...]]] = {
    "contact": (("email",), ("EMAIL",)),
    "ticket": (("requester_email",), ("requester", "email")),
    "invoice": (("customer", "email"),),
}


def _string_at(path: tuple[str, ...]) -> str:
    """SQL for the JSON string at ``path`` of the parsed payload ``_p``; NULL for anything else."""
    value = f"element_at(_p, {sql_string(path[0])})"
    for key in path[1:]:
        value = f"element_at(try_cast({value} AS map<string, variant>), {sql_string(key)})"
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN try_cast({value} AS string) END"


def addresses(latest: DataFrame, paths: Mapping[str, Sequence[tuple[str, ...]]] = ADDRESS_PATHS) -> DataFrame:
    """``(entity_type, entity_href, address)`` for every address in current payloads, A to Z in lower case."""
    parsed = latest.where(F.col("entity_type").isin(list(paths))).select(*ENTITY_KEY, strict_object("entity_data").alias("_p"))
    found = F.lit(None).cast("array<string>")
    for entity_type, own in paths.items():
        found = F.when(F.col("entity_type") == entity_type, F.array(*[F.expr(_string_at(p)) for p in own])).otherwise(found)
    lower = F.translate("address", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return parsed.select(*ENTITY_KEY, F.explode(found).alias("address")).where("address <> ''").select(*ENTITY_KEY, lower.alias("address")).distinct()


def link_people(found: DataFrame) -> DataFrame:
    """One row per entity with an address: the first entity of its person, and how many entities the person has.

    Every entity is connected with the first one at each of its addresses, not with all others there,
    so an address that many share gives one link for each of them. No join broadcasts, as in :func:`connected`.
    """
    nodes = found.select(F.struct(*ENTITY_KEY).alias("a"), "address")
    first = nodes.groupBy("address").agg(F.min("a").alias("b"))
    people = connected(nodes.join(first.hint("merge"), "address").select("a", "b"))
    sizes = people.groupBy("root").agg(F.count(F.lit(1)).alias("entities"))
    return people.join(sizes.hint("merge"), "root").select(
        "node.*", F.col("root.entity_type").alias("person_type"), F.col("root.entity_href").alias("person_href"), "entities")


def covered_entities(people: DataFrame, requested: DataFrame, entity_type: str = "contact") -> DataFrame:
    """``(requested_href, entity_type, entity_href)``: each requested entity itself and all others of the same person."""
    asked = requested.select(F.col("entity_href").alias("requested_href")).distinct()
    person = ["person_type", "person_href"]
    own = people.where(F.col("entity_type") == entity_type).join(asked.hint("merge"), F.col("entity_href") == F.col("requested_href"))
    others = people.join(own.select("requested_href", *person).hint("merge"), person).select("requested_href", *ENTITY_KEY)
    return others.union(asked.select("requested_href", F.lit(entity_type), "requested_href")).distinct()
