"""The size-dependent plan choices give the same rows whichever path is taken."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from entitylog.operators import components, people
from entitylog.operators.topk import top_n_per_group
from entitylog.operators.versions import changed_since, latest_entity_state, merge_state
from entitylog.session import stored
from entitylog.sources.tables import read_table
from tests.helpers import HISTORY, envelopes


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_two_level_top_n_equals_a_single_ranking(spark):
    df = spark.range(5000).select(
        (F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 1000).alias("v"), F.col("id").alias("tie")
    ).repartition(16)
    order = [F.col("v").desc(), F.col("tie").desc()]
    got = top_n_per_group(df, ["g"], order, 50, slots=3)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 50)
    assert _rows(got) == _rows(want)


def test_changed_since_paths_agree(spark, odd_dir):
    log = read_table(spark, odd_dir, "entity_log")
    since = "2024-10-01 00:00:00"
    broadcast_path = changed_since(log, since)
    plain_path = changed_since(log, since, max_broadcast_keys=0)
    assert _rows(broadcast_path) == _rows(plain_path)
    assert _rows(plain_path) == _rows(latest_entity_state(log).where(F.col("event_moment") > F.lit(since)))


def test_merge_paths_agree(spark):
    state = latest_entity_state(envelopes(spark, HISTORY))
    batch = envelopes(spark, [("order", "o/2", "2", '{"v": "c"}', "2024-02-01", None),
                              ("order", "o/9", "9", '{"v": "n"}', "2024-02-01", None)])
    results = [_rows(merge_state(state, batch, broadcast_keys=b)) for b in (None, True, False)]
    assert results[0] == results[1] == results[2]


def test_bucket_map_and_udf_paths_agree(spark, odd_dir):
    from entitylog.functions.hashing import apply_bucket, bucket_mapping

    log = read_table(spark, odd_dir, "entity_log").select("entity_type", "entity_href")
    mapped = apply_bucket(log, bucket_mapping(log), "b")
    by_udf = apply_bucket(log, None, "b")
    assert _rows(mapped) == _rows(by_udf)


def test_long_chains_are_connected_in_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(components, "stored", lambda df: rounds.append(stored(df)) or rounds[-1])
    names = [r[0] for r in spark.range(201).select(F.md5(F.col("id").cast("string"))).collect()]
    links = spark.createDataFrame(list(zip(names, names[1:])), "a string, b string")
    assert dict(components.connected(links).collect()) == dict.fromkeys(names, min(names))
    assert len(rounds) <= 12


def test_persons_are_linked_without_broadcasts(spark):
    found = spark.createDataFrame([("contact", "c/1", "x@test"), ("ticket", "t/1", "x@test"), ("ticket", "t/2", "y@test")],
                                  "entity_type string, entity_href string, address string")
    linked = people.link_people(found)
    assert _rows(linked) == [("contact", "c/1", "contact", "c/1", "2"), ("ticket", "t/1", "contact", "c/1", "2"), ("ticket", "t/2", "ticket", "t/2", "1")]
    covered = people.covered_entities(linked, spark.createDataFrame([("c/1",)], "entity_href string"))
    assert _rows(covered) == [("c/1", "contact", "c/1"), ("c/1", "ticket", "t/1")]
    assert "Broadcast" not in covered._jdf.queryExecution().executedPlan().toString()
