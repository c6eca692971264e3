"""Latest state, history, point-in-time state and merges on small built rows."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from entitylog.operators.versions import (
    collapse_replays,
    latest_entity_state,
    merge_state,
    state_as_of,
    version_history,
)
from tests.helpers import HISTORY, envelopes


def _latest(df):
    return {(r.entity_type, r.entity_href): (r.entity_id, r.entity_data, r.event_type) for r in df.collect()}


def test_latest_state_picks_newest_version(spark):
    got = _latest(latest_entity_state(envelopes(spark, HISTORY)))
    assert got == {
        ("order", "o/1"): ("1b", '{"v": "paid"}', "update"),
        ("order", "o/2"): ("2", '{"v": "b"}', None),
        ("order", "o/3"): ("3", '{"v": "x"}', None),
        ("order", "o/4"): ("4", "{}", "delete"),
        ("order", "o/5"): ("1b", '{"v": "same id"}', None),
        ("user", "o/1"): ("9", '{"v": "other"}', None),
    }


def test_nulls_are_lowest_in_version_order(spark):
    rows = [("t", "h", None, '{"a":1}', "2024-01-01", "x"), ("t", "h", "1", '{"a":1}', "2024-01-01", None)]
    assert _latest(latest_entity_state(envelopes(spark, rows))) == {("t", "h"): ("1", '{"a":1}', None)}


def test_history_numbers_distinct_versions(spark):
    hist = {(r.entity_type, r.entity_href, r.version_no): r for r in version_history(envelopes(spark, HISTORY)).collect()}
    assert len(hist) == collapse_replays(envelopes(spark, HISTORY)).count() == 10
    o1 = [hist[("order", "o/1", n)] for n in (1, 2, 3)]
    assert [r.entity_data for r in o1] == ['{"v": "new"}', '{"v": "late"}', '{"v": "paid"}']
    assert o1[0].valid_to == o1[1].valid_from and o1[2].valid_to is None
    assert [r.is_latest for r in o1] == [False, False, True]
    o2 = [hist[("order", "o/2", n)] for n in (1, 2)]
    assert o2[0].valid_to == o2[0].valid_from  # versions at the same moment


def test_state_as_of(spark):
    got = _latest(state_as_of(envelopes(spark, HISTORY), "2024-01-02 00:00:00"))
    assert got[("order", "o/1")] == ("1", '{"v": "late"}', "update")
    assert ("user", "o/1") not in got


def test_merge_keeps_newer_state_and_is_idempotent(spark):
    state = latest_entity_state(envelopes(spark, HISTORY))
    batch = envelopes(spark, [
        ("order", "o/1", "0", '{"v": "older"}', "2023-12-31", None),  # late and older: ignored
        ("order", "o/2", "2", '{"v": "c"}', "2024-02-01", None),
        ("order", "o/9", "9", '{"v": "new"}', "2024-02-01", None),
    ])
    once = merge_state(state, batch)
    twice = merge_state(once, batch)
    got = _latest(once)
    assert got[("order", "o/1")][1] == '{"v": "paid"}'
    assert got[("order", "o/2")][1] == '{"v": "c"}'
    assert ("order", "o/9") in got and len(got) == 7
    assert _latest(twice) == got


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=4))
def test_latest_state_ignores_order_replays_and_batches(spark, seed, parts):
    rows = list(HISTORY)
    rnd = random.Random(seed)
    replayed = rows + rnd.sample(rows, k=4)
    rnd.shuffle(replayed)
    df = envelopes(spark, replayed).repartition(parts)
    assert _latest(latest_entity_state(df)) == _latest(latest_entity_state(envelopes(spark, HISTORY)))
    # Merging in batches equals one pass over everything.
    half = len(replayed) // 2
    state = latest_entity_state(envelopes(spark, replayed[:half]))
    merged = merge_state(state, envelopes(spark, replayed[half:]))
    assert _latest(merged) == _latest(latest_entity_state(envelopes(spark, HISTORY)))


def test_history_with_hot_entities_sliced_equals_unsliced(spark, odd_dir):
    from entitylog.sources.tables import read_table

    log = read_table(spark, odd_dir, "entity_log")
    plain = version_history(log, hot_rows=10**12, previous=True)
    sliced = version_history(log, hot_rows=20, slice_rows=7, previous=True)
    rows = lambda df: sorted(tuple(str(x) for x in r) for r in df.collect())
    assert rows(sliced) == rows(plain)


def test_out_of_order_with_hot_entities_sliced_equals_unsliced(spark, odd_dir):
    from entitylog.sources.incoming import out_of_order
    from entitylog.sources.tables import read_table

    recs = read_table(spark, odd_dir, "incoming_records")
    rows = lambda df: sorted(tuple(str(x) for x in r) for r in df.collect())
    assert rows(out_of_order(recs, hot_rows=5, slice_rows=3)) == rows(out_of_order(recs, hot_rows=10**12))


def test_versions_of_one_moment_spread_over_slices(spark):
    from pyspark.sql import functions as F

    from entitylog.operators import skew

    # Made-up versions, all of one entity and one second.
    log = envelopes(spark, [("order", "o/1", "1", f'{{"v": {i}}}', "2024-01-01", None) for i in range(900)])
    order = [F.col("event_moment"), F.substring("entity_data", 1, 256)]
    hot = skew.hot_entities(log, ["entity_type", "entity_href"], order, 100, 100)
    sizes = [r["count"] for r in skew.add_slices(log, ["entity_type", "entity_href"], order, hot).groupBy(skew.SLICE).count().collect()]
    assert len(sizes) == 9 and max(sizes) < 300
    found = version_history(log, hot_rows=100, slice_rows=100).orderBy("version_no").collect()
    assert [r.entity_data for r in found] == sorted(f'{{"v": {i}}}' for i in range(900))
    assert [r.version_no for r in found] == list(range(1, 901)) and [r.is_latest for r in found] == [False] * 899 + [True]
