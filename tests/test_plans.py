"""Physical plans: pushdown, pruning, partial aggregation, and no row-at-a-time Python."""

from __future__ import annotations

from entitylog import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_state_aggregates_partially_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.latest_entity_state(spark, small_dir))
    assert "partial_max" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_as_of_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.entity_state_as_of(spark, small_dir))
    assert "PushedFilters: [IsNotNull(event_moment), LessThanOrEqual(event_moment" in plan


def test_projection_is_pruned_at_the_scan(spark, small_dir):
    plan = _plan(jobs.distinct_entity_types(spark, small_dir))
    assert "ReadSchema: struct<entity_type:string>" in plan


def test_sample_uses_group_limits(spark, small_dir):
    plan = _plan(jobs.recent_versions_sample(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_flatten_parses_each_payload_once(spark, small_dir):
    plan = jobs.flatten_payloads(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1


def test_bucketing_stays_in_the_jvm(spark, small_dir):
    from entitylog.plans.store import with_bucket
    from entitylog.sources.tables import read_table

    plan = _plan(with_bucket(read_table(spark, small_dir, "entity_log")))
    assert "Python" not in plan
    assert "BroadcastHashJoin" in plan


def test_history_shuffles_once_without_hot_entities(spark, small_dir):
    plan = _plan(jobs.entity_version_history(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1


def test_latest_state_shuffles_once(spark, small_dir):
    plan = _plan(jobs.latest_entity_state(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1


def test_redaction_broadcasts_rules_and_never_shuffles_the_log(spark, small_dir):
    plan = _plan(jobs.redact_personal_fields(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    # The only exchange gathers the rule lists per type, not the log rows.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


def test_each_body_is_checked_for_its_own_feed(spark, small_dir):
    from entitylog.sources.feeds import split_responses
    from entitylog.sources.tables import read_table

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(split_responses(read_table(spark, small_dir, "feed_responses")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert [sum(f"EqualTo(feed,{name})" in scan for scan in scans) for name in ("objects_by_date", "activity_list")] == [1, 1]
