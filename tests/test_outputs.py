"""Tables that the change jobs write, and requests on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caseflow import jobs
from caseflow.plans.registration import decide_registrations
from caseflow.session import configure
from caseflow.sources.requests import body_ok, parsed_body


@pytest.fixture(scope="module")
def smallest(data_dir):
    return f"{data_dir}/sf0.001"


def test_a_body_is_one_object_and_nothing_more(spark):
    configure(spark)
    bodies = {'{"a":1}': True, ' {"a":1} \n': True, '{"a":1,"a":2}': True, '{"a":1} x': False, '{"a":1}}': False, '{"a":1}]': False,
              '{"a":1},{"b":2}': False, '{"a":1},"b":2': False, '{"a":': False, "[1]": False, "": False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.ok for r in rows.select("body", body_ok(F.col("body"), parsed_body(F.col("body"))).alias("ok")).collect()} == bodies


def test_patches_reach_the_new_incidents_table(spark, smallest, tmp_path):
    patches = {r.incident_id: r for r in jobs.patch_incidents(spark, smallest, str(tmp_path / "out")).collect()}
    old = {r.incident_id: r for r in spark.read.parquet(f"{smallest}/incidents.parquet").collect()}
    new = {r.incident_id: r for r in spark.read.parquet(str(tmp_path / "out/incidents")).collect()}
    assert patches and new.keys() == old.keys()
    for key, row in new.items():
        expected = old[key].asDict() | (patches[key].asDict() if key in patches else {})
        assert row.asDict() == expected
    assert {r.reason for r in spark.read.parquet(str(tmp_path / "out/not_found")).collect()} <= {"not_found"}


def test_assignments_leave_one_active_and_mark_the_incident(spark, smallest, tmp_path):
    added = jobs.apply_assignments(spark, smallest, str(tmp_path / "out")).collect()
    touched = {r.incident_id for r in added}
    active = [r.incident_id for r in spark.read.parquet(str(tmp_path / "out/incident_assignments")).filter("is_active").collect() if r.incident_id in touched]
    assert sorted(active) == sorted(touched)
    states = {r.incident_id: r.current_status_id for r in spark.read.parquet(str(tmp_path / "out/incidents")).collect()}
    assert {states[i] for i in touched} == {3}


def test_blocked_deletions_change_nothing(spark, smallest, tmp_path):
    jobs.cascade_delete_users(spark, smallest, str(tmp_path / "all")).collect()
    assert spark.read.parquet(str(tmp_path / "all/blockers")).count() > 0
    assert not (tmp_path / "all/users").exists()
    assert jobs.cascade_delete_users(spark, smallest, str(tmp_path / "none"), user_ids=[]).count() == 0
    assert spark.read.parquet(str(tmp_path / "none/users")).count() == spark.read.parquet(f"{smallest}/users.parquet").count()


def test_many_requests_with_one_phone(spark):
    start = dt.datetime(2026, 7, 1)
    # Made up: all share a phone, two chains share e-mails.
    rows = [(i, start + dt.timedelta(seconds=i), "1", f"e{i}") for i in range(3000)]
    rows += [(5000, start, "a", "x"), (5001, start, "b", "x"), (5002, start, "b", "y"), (5003, start, "a", "x")]
    candidates = spark.createDataFrame(rows, "request_id long, received_at timestamp, phone string, email string")
    users = spark.createDataFrame([], "phone string, email string")
    reasons = {r.request_id: r.reason for r in decide_registrations(candidates, users).collect()}
    assert len(reasons) == len(rows)
    assert [i for i, reason in reasons.items() if reason is None and i < 5000] == [0]
    assert [reasons[i] for i in range(5000, 5004)] == [None, "email_taken", None, "phone_taken"]
