"""The command line and the session's shared work folder."""

from __future__ import annotations

import os
import tempfile

from entitylog.__main__ import available_jobs, main
from entitylog.session import shared_root, unique_namespace, work_dir


def test_cli_writes_a_job_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "types")
    main(["distinct_entity_types", small_dir, "--out", out, "--master", spark.sparkContext.master])
    written = spark.read.parquet(out)
    assert written.columns == ["entity_type"]
    assert written.count() == spark.read.parquet(os.path.join(small_dir, "entity_log.parquet")).select(
        "entity_type").distinct().count()


def test_every_job_is_listed():
    jobs = available_jobs()
    assert "latest_entity_state" in jobs and "publish_entity_views" in jobs
    assert all(not name.startswith("_") for name in jobs)


def test_work_folders_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert unique_namespace("s") != unique_namespace("s")


def test_jobs_pin_the_session_to_utc(spark, small_dir):
    from entitylog import jobs

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    days = jobs.daily_type_volume(spark, small_dir)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    got = {(r.entity_type, str(r.day)): r.rows for r in days.collect()}
    from collections import Counter

    from tests import brute

    want = Counter((r["entity_type"], str(r["event_moment"].date())) for r in brute.read(small_dir, "entity_log"))
    assert got == dict(want)
