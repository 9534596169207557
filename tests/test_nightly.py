"""The nightly batch: requests that name rows which earlier requests of the same log created (made-up rows)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from caseflow.plans.batch import request_batch_tables
from caseflow.schema import SCHEMAS
from caseflow.sources.tables import Tables

T0 = dt.datetime(2026, 7, 1)


@pytest.fixture(scope="module")
def applied(spark):
    t = Tables(spark, "unused")
    rows = {
        "incident_types": [(1, "Lost", 2, None)], "locations": [(1, "Gate", None, None, None, None)],
        "users": [(7, "Ann", None, "a@campus.example.edu", "x", "Admin", T0, True)],
        "incidents": [(10, 7, 1, 1, True, 2, 1, "old", T0, T0)],
        "forum_posts": [(5, 3, 7, "p", False, T0)], "forum_threads": [(3, 7, "t", T0, False, None)],
    }
    intake = {"reported_by": 8, "type_id": 1, "location_id": 1, "description": "new", "is_public": True}
    log = [
        ("POST", "/api/incidents/11/status", {"new_status_id": 2}),  # too early: incident 11 comes later
        ("POST", "/api/incidents", intake),  # too early: user 8 comes later
        ("POST", "/api/auth/register", {"name": "Bo", "email": "b@campus.example.edu", "password": "made up", "role": "User"}),
        ("POST", "/api/incidents", intake),
        ("PUT", "/api/users/8/role", {"role": "Responder"}),
        ("POST", "/api/incidents/11/assignments", {"assigned_to": 8}),
        ("POST", "/api/incidents/11/comments", {"user_id": 7, "comment_text": "seen"}),
        ("POST", "/api/forum/threads", {"user_id": 8, "title": "About it", "content": "first", "incident_id": 11}),
        ("POST", "/api/forum/threads/4/posts", {"user_id": 8, "content": "second"}),
        ("PUT", "/api/incidents/11", {"severity_id": 4}),
        ("POST", "/api/incidents/11/resolve", {"resolver_id": 8}),
        ("PUT", "/api/notifications/1/read", None),
        ("POST", "/api/incidents/12/resolve", {"resolver_id": 8}),  # unknown
    ]
    rows["api_requests"] = [(i, T0 + dt.timedelta(minutes=i), method, path, 7, body and json.dumps(body)) for i, (method, path, body) in enumerate(log, 1)]
    t._cache = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}
    return {name: [tuple(row) for row in df.collect()] for name, df in request_batch_tables(t).items()}


def test_a_new_incident_goes_through_its_whole_life_in_one_log(applied):
    at = lambda i: T0 + dt.timedelta(minutes=i)
    assert sorted(applied["incidents"]) == [(10, 7, 1, 1, True, 2, 1, "old", T0, T0), (11, 8, 1, 1, True, 4, 4, "new", at(4), at(11))]
    assert sorted(row[1:] for row in applied["status_history"]) == [(11, 1, 3, 7, at(6)), (11, 3, 4, None, at(11))]
    assert applied["incident_assignments"] == [(1, 11, 8, at(6), False)]


def test_new_users_and_threads_can_be_named(applied):
    assert [(row[0], row[5]) for row in sorted(applied["users"])] == [(7, "Admin"), (8, "Responder")]
    assert sorted(applied["forum_threads"])[1][:3] == (4, 8, "About it")
    assert [row[1:4] for row in sorted(applied["forum_posts"])] == [(3, 7, "p"), (4, 8, "first"), (4, 8, "second")]


def test_reporters_hear_of_their_new_incident(applied):
    notes = sorted(applied["notifications"])
    assert [row[1:3] for row in notes] == [(8, 11)] * 3
    assert [row[-1] for row in notes] == [True, False, False]
