"""Change jobs against brute-force sequential folds over small made-up request logs."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from caseflow.plans import forum, registration
from caseflow.schema import SCHEMAS

T0 = dt.datetime(2026, 7, 1)


def _requests(spark, rows):
    """rows: (request_id, seconds, method, path, actor_id, body dict/str/None)."""
    data = [
        (rid, T0 + dt.timedelta(seconds=s), m, p, a, json.dumps(b) if isinstance(b, dict) else b)
        for rid, s, m, p, a, b in rows
    ]
    return spark.createDataFrame(data, SCHEMAS["api_requests"])


def _table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_reaction_toggles_match_sequential_fold(spark):
    rnd = random.Random(7)
    rows, rid = [], 0
    for _ in range(400):
        rid += 1
        post, user = rnd.choice([1, 2, 3]), rnd.choice([10, 11])
        kind = rnd.choice(["like", "dislike", "like", "Like"])
        # Ties in time are broken by request id; some requests are redelivered copies.
        rows.append((rid, rnd.randint(0, 50), "POST", f"/api/forum/posts/{post}/react", user, {"user_id": user, "reaction_type": kind}))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    raw = _requests(spark, rows)
    posts = _table(spark, "forum_posts", [(p, 1, 10, "x", False, T0) for p in (1, 2)])
    got = {(r.post_id, r.user_id): (r.reaction_type, r.decided_at) for r in forum.apply_reactions(raw, posts).collect()}

    state = {}
    for rid, s, _m, path, _a, body in sorted(set((r[0], r[1], r[2], r[3], r[4], json.dumps(r[5])) for r in rows), key=lambda r: (r[1], r[0])):
        b = json.loads(body)
        post = int(path.split("/")[4])
        if post not in (1, 2) or b["reaction_type"] not in ("like", "dislike"):
            continue
        key = (post, b["user_id"])
        cur = state.get(key)
        state[key] = None if cur and cur[0] == b["reaction_type"] else (b["reaction_type"], T0 + dt.timedelta(seconds=s))
    want = {k: v for k, v in state.items() if v}
    assert got == want


def test_registration_greedy_acceptance_matches_fold(spark):
    rnd = random.Random(11)
    # Made-up users, e-mails, phones and passwords for the test; none is a real account.
    users = _table(spark, "users", [(1, "A", "555", "taken@campus.example.edu", "$2x", "User", T0, True)])
    emails = ["a@campus.example.edu", "b@campus.example.edu", "taken@campus.example.edu", "c@elsewhere.example.com", "d@cs.campus.example.edu"]
    phones = ["1", "2", "555", "", None]
    rows = []
    for rid in range(1, 120):
        body = {"name": rnd.choice(["N", " ", "M"]), "email": " " + rnd.choice(emails), "phone": rnd.choice(phones),
                "password": rnd.choice(["secret1", "abc"]), "role": rnd.choice(["Admin", "boss", None])}
        rows.append((rid, rnd.randint(0, 30), "POST", "/api/auth/register", None, body))
    raw = _requests(spark, rows)
    judged = registration.judged_registrations(raw, users)
    got_users = {r.request_id: (r.user_id, r.role, r.is_active, r.phone) for r in registration.ingest_users(judged, users).collect()}
    got_rejects = {r.request_id: r.reason for r in registration.refused_registrations(judged).collect()}

    phones_taken, emails_taken = {"555"}, {"taken@campus.example.edu"}
    next_id, want_users, want_rejects = 2, {}, {}
    suffixes = ("@campus.example.edu", "@ugrad.campus.example.edu", "@cs.campus.example.edu", "@patrol.example.org")
    for rid, _s, _m, _p, _a, b in sorted(rows, key=lambda r: (r[1], r[0])):
        name, email = b["name"].strip(), b["email"].strip()
        phone = (b["phone"] or "").strip()
        if not name or not email or not b["password"]:
            want_rejects[rid] = "missing_field"
        elif len(b["password"]) < 6:
            want_rejects[rid] = "weak_password"
        elif not email.endswith(suffixes):
            want_rejects[rid] = "bad_domain"
        elif phone and phone in phones_taken:
            want_rejects[rid] = "phone_taken"
        elif email in emails_taken:
            want_rejects[rid] = "email_taken"
        else:
            role = b["role"] if b["role"] in ("User", "Admin", "Analyst", "Responder") else "User"
            want_users[rid] = (next_id, role, role == "User", phone or None)
            next_id += 1
            emails_taken.add(email)
            if phone:
                phones_taken.add(phone)
    assert got_rejects == want_rejects
    assert got_users == want_users
