"""Jobs over time, accounts and cases against plain loops, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import pytest

from caseflow import jobs
from caseflow.operators.percentiles import percentiles
from caseflow.plans import accounts, timeline
from caseflow.schema import SCHEMAS, STATUSES

T0, HOUR = dt.datetime(2026, 1, 1), dt.timedelta(hours=1)
ROLES = ["User", "Admin", "Responder", "Analyst"]


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name]).repartition(3)


@pytest.fixture(scope="module")
def world():
    """Incidents, history, comments and users with NULLs, ties, unknown ids and one busy incident."""
    dice = random.Random(3)
    pick = lambda *values: dice.choice(values)
    when = lambda: pick(None, *[T0 + HOUR * dice.randrange(900) for _ in range(12)])
    users = [(i, f"n{i}", None, f"e{i}", "x", pick(*ROLES), T0, True) for i in range(1, 12)]
    incidents = [
        (i, pick(None, 1, 2, 3, 99), pick(1, 2, None), pick(1, 2, 3, 4, 77, None), True, pick(1, 2, None), pick(1, 2, 4, 9, None), "d", when(), when())
        for i in range(1, 60)
    ]
    history = [(i, pick(1, 1, 1, 500, None, *range(2, 60)), pick(None, 1, 2, 3), pick(None, 1, 2, 4, 5, 8), pick(None, 1), when()) for i in range(1, 400)]
    comments = [(i, dice.randrange(1, 70), pick(None, *range(1, 14)), "c", False, False, when()) for i in range(1, 90)]
    return {"users": users, "incidents": incidents, "status_history": history, "incident_comments": comments}


def test_percentiles_are_exact(spark):
    rows = [(g, (i * 7) % 5, 100 * (g or 0) + i) for g, n in ((None, 1), (1, 2), (2, 10), (3, 11)) for i in range(n)]
    found = percentiles(spark.createDataFrame(rows, "g int, v int, id int"), ["g"], "v", "id", {"median": 50, "p90": 90})
    groups = defaultdict(list)
    for g, v, _ in sorted(rows, key=lambda row: row[1]):
        groups[g].append(v)
    assert {row.g: (row.median, row.p90) for row in found.collect()} == {g: tuple(own[math.ceil(share * len(own) / 100) - 1] for share in (50, 90)) for g, own in groups.items()}


def test_backlog(spark, world):
    reported = {row[0]: row[8] for row in world["incidents"] if row[8]}
    history = sorted((row[5], row[0], row[1], row[3]) for row in world["status_history"] if row[1] in reported and row[5] and row[3] in range(1, 6))
    expected = {}
    for day in {at.date() for at in [*reported.values(), *(row[0] for row in history)]}:
        status = {i: 1 for i, at in reported.items() if at.date() <= day}
        status.update({i: new for at, _, i, new in history if at.date() <= day and i in status})
        counts = Counter(status.values())
        assert sum(counts.values()) == len(status)
        expected |= {(day, i, name): counts[i] for i, name in STATUSES}
    found = timeline.status_backlog_daily(table(spark, "incidents", world["incidents"]), table(spark, "status_history", world["status_history"]))
    assert {tuple(row[:3]): row.incidents for row in found.collect()} == expected


def test_first_responses(spark, world):
    role = {row[0]: row[5] for row in world["users"]}
    waits, pairs = defaultdict(list), Counter()
    for i, reporter, kind, _, _, severity, _, _, at, _ in world["incidents"]:
        told = [row[5] for row in world["status_history"] if row[1] == i and row[3] in range(1, 6)]
        told += [row[6] for row in world["incident_comments"] if row[1] == i and reporter and role.get(row[2], "User") != "User" and row[2] != reporter]
        later = [time - at for time in told if at and time and time >= at]
        pairs[kind, severity] += 1
        waits[kind, severity] += [min(later) / HOUR] if later else []
    rank = lambda own, share: sorted(own)[math.ceil(share * len(own) / 100) - 1] if own else None
    expected = {pair: (n, n - len(waits[pair]), rank(waits[pair], 50), rank(waits[pair], 90)) for pair, n in pairs.items()}
    found = timeline.first_response_times(*(table(spark, name, world[name]) for name in ("incidents", "status_history", "incident_comments", "users")))
    assert {tuple(row[:2]): tuple(row[2:]) for row in found.collect()} == expected


def test_surges(spark, world):
    counts = Counter((row[3], row[8].date()) for row in world["incidents"] * 2 if row[3] is not None and row[8])
    start, expected = min(day for _, day in counts), {}
    for (place, day), n in counts.items():
        before = sum(counts[place, day - dt.timedelta(k)] for k in range(1, 29))
        known = day >= start + dt.timedelta(28)
        expected[place, day] = (n, before / 28 if known else None, n >= 3 and 28 * n >= 3 * before if known else None)
    found = timeline.report_surges(table(spark, "incidents", world["incidents"] * 2))
    assert {tuple(row[:2]): tuple(row[2:]) for row in found.collect()} == expected


def test_accounts_of_one_person_merge_once(spark, data_dir, tmp_path):
    """A chain of e-mail, phone and e-mail; then the written tables hold nobody twice."""
    user = lambda i, phone, email: (i, "n", phone, email, "x", "User", T0, True)
    users = [user(5, None, " A@x "), user(3, "1", "a@X"), user(9, "1 ", "b"), user(2, " ", "b"), user(7, "", "c"), user(8, "  ", "É"), user(10, None, "é")]
    merged = accounts.same_person(table(spark, "users", users))
    assert {tuple(row) for row in merged.collect()} == {(3, 2), (5, 2), (9, 2)}
    found = jobs.merge_duplicate_users(spark, f"{data_dir}/sf0.01", str(tmp_path / "out"))
    assert not found.isEmpty()
    assert found.join(found.selectExpr("user_id as kept_user_id"), "kept_user_id").isEmpty()
    assert jobs.merge_duplicate_users(spark, str(tmp_path / "out"), str(tmp_path / "again")).isEmpty()


def test_rights_from_someone_not_entitled_do_not_count(spark):
    users = [(i, "n", None, f"e{i}", "x", role, T0, True) for i, role in enumerate(["Admin", "User", "User", "User", "Responder", "admin"], 1)]
    dice = random.Random(4)
    rows = []
    for i in range(1, 400):
        route = dice.choice(["role", "role", "status", "assign", "comment"])
        path = {"role": f"/api/users/{dice.randrange(1, 9)}/role", "status": "/api/users/1/status", "assign": "/api/incidents/1/assignments", "comment": "/api/incidents/1/comments"}[route]
        body = json.dumps({"role": dice.choice([*ROLES, "Admin", "admin"])}) if dice.random() < 0.95 else "{"
        rows.append((i, T0 + HOUR * dice.randrange(200), "PUT" if path.startswith("/api/users") else "POST", path, dice.choice([None, *range(1, 10)]), body))
    registered = spark.createDataFrame([(7, 1000, "Responder", T0 + 50 * HOUR)], "user_id long, request_id long, role string, created_at timestamp")
    role, expected = {row[0]: row[5] for row in users}, {}
    for i, at, _, path, actor, body in sorted(rows, key=lambda row: (row[1], row[0])):
        if at > T0 + 50 * HOUR:
            role.setdefault(7, "Responder")
        needed = ["Admin"] if "users" in path else ["Admin", "Responder"] if "assign" in path else None
        if actor is None:
            expected[i] = None, "unauthenticated"
        elif needed and role.get(actor) not in needed:
            expected[i] = role.get(actor), "forbidden"
        elif path.endswith("role") and (target := int(path.split("/")[3])) in role and body != "{" and json.loads(body)["role"] in ROLES:
            role[target] = json.loads(body)["role"]
    found = accounts.access_violations(table(spark, "api_requests", rows + rows[:20]), table(spark, "users", users), registered)
    assert {row.request_id: (row.role, row.reason) for row in found.collect()} == expected


def test_case_files_hold_each_event_once_in_order(spark, data_dir):
    files = jobs.export_case_files(spark, f"{data_dir}/sf0.001").collect()
    events = [(file.incident_id, event) for file in files for event in file.events]
    for file in files:
        order = [(event.event_time is None, event.event_time or T0, event.kind, event.row_id) for event in file.events]
        assert order == sorted(order)
    known = spark.createDataFrame([(file.incident_id,) for file in files], "incident_id long")
    for kind in ("status_history", "incident_assignments", "incident_comments", "incident_media", "notifications", "forum_threads"):
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{kind}.parquet").join(known, "incident_id")
        assert sorted((i, event.row_id) for i, event in events if event.kind == kind) == sorted((row.incident_id, row[rows.columns[1]]) for row in rows.collect())


def test_loaded_tables_break_no_rule(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.01", tmp_path / "out"
    refused = jobs.load_valid_snapshot(spark, root, str(out))
    assert {row.reason for row in refused.select("reason").distinct().collect()} == {"domain", "duplicate", "orphan"}
    for check in (jobs.check_domain, jobs.check_unique, jobs.check_fk):
        assert check(spark, str(out / "loaded")).isEmpty()
    users = spark.read.parquet(f"{root}/users.parquet")
    gone = refused.where("table_name = 'users'").selectExpr("row_id as reported_by")
    left = spark.read.parquet(f"{root}/incidents.parquet").join(gone, "reported_by")
    assert left.join(refused.where("table_name = 'incidents'").selectExpr("row_id as incident_id"), "incident_id", "left_anti").isEmpty()
    assert spark.read.parquet(str(out / "loaded/users.parquet")).count() + gone.count() == users.count()
    assert jobs.load_valid_snapshot(spark, str(out / "loaded"), str(tmp_path / "again")).isEmpty()
