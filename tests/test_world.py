"""Views, requests and validators on a small campus made up for these tests, with NULLs, ties and orphans."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from caseflow.plans import forum, integrity, views
from caseflow.plans.commands import comment_commands, photo_commands, post_commands, rejected, thread_commands
from caseflow.schema import SCHEMAS
from caseflow.session import configure
from caseflow.sources.tables import Tables

T0, T1, T2, T3 = (dt.datetime(2026, 7, day) for day in range(1, 5))
LONG = "n" * 101
INTAKE = {"reported_by": 2, "type_id": 1, "location_id": 1, "description": "d"}
ROWS = {
    "users": [
        (1, "Ann", None, "a@campus.example.edu", "x", "Admin", T0, True), (2, "Bob", "5", "b@campus.example.edu", "x", "User", T0, True),
        (3, "Cy", None, "c@campus.example.edu", "x", "Responder", T0, False), (4, "Di", None, "a@campus.example.edu", "x", "User", T0, None),
        (5, LONG, None, None, None, "boss", T0, False),
    ],
    "incident_types": [(1, "Lost", 2, None), (4, "Medical", None, None), (2, "Noise", 9, None)],
    "locations": [(2, "Hall", None, None, None, None), (1, "Gate", None, None, "North", None)],
    "incidents": [
        (10, 2, 1, 1, True, 2, 1, "bag", T1, T1), (11, 9, 7, None, False, 5, None, "x", None, None),
        (12, 1, 4, 2, None, 4, 3, "fall", T1, T2), (13, None, 1, 1, False, 1, 4, "key", T0, T3),
    ],
    "incident_assignments": [
        (20, 10, 3, T1, True), (21, 10, 1, None, True), (22, 12, 3, T1, False), (23, 12, 1, T2, None), (24, 13, 8, T1, True), (25, 13, 3, T1, True),
    ],
    "incident_media": [
        (32, "photo", 10, 2, T1, "b"), (31, "photo", 10, 2, None, "a"), (33, "video", 10, 1, T2, "v"),
        (34, "audio", 12, 9, T1, "s"), (35, "photo", 12, 9, T1, "p"), (36, "photo", None, 2, T1, "q"),
    ],
    "incident_comments": [
        (40, 10, 3, "c", False, False, T2), (41, 10, 3, "i", True, False, T1), (42, 10, 2, "own", None, False, T1), (43, 10, 9, "o", False, False, T1),
        (44, 10, 1, "first", False, True, T1), (45, 12, 1, "self", False, False, None), (46, 13, 1, "n", False, False, T1),
    ],
    "status_history": [
        (50, 10, None, 1, 2, T1), (51, 10, 1, 2, 9, T1), (52, 12, 2, 3, 1, None), (53, 99, 1, 2, 1, T1), (54, 13, 1, 7, 1, T0), (55, 12, 1, 2, 1, T2),
    ],
    "notifications": [
        (60, 2, 10, "m", "Status Update", T1, False), (61, 2, 99, "m", None, None, False), (62, 2, None, "m", "Gossip", T2, True),
        (63, None, 10, "m", None, T1, False), (64, 2, 10, "m", None, T1, None),
    ],
    "forum_threads": [(70, 2, "t", T1, False, 10), (71, 9, None, T1, False, None)],
    "forum_posts": [(80, 70, 2, "p", False, T2), (81, 70, 9, "q", True, T1), (82, 70, 1, "r", False, None), (83, 98, None, None, False, T1)],
}
REQUESTS = [
    ("POST", "/api/incidents", INTAKE | {"location_id": "2", "photos": ["p1", "p2"], "audios": ["a1"]}),  # 1
    ("POST", "/api/incidents", INTAKE | {"type_id": 4, "severity_id": 1, "is_public": "true"}),
    ("POST", "/api/incidents", INTAKE | {"type_id": 2, "severity_id": "null"}),
    ("POST", "/api/incidents", INTAKE | {"description": ""}),
    ("POST", "/api/incidents", INTAKE | {"reported_by": "x2"}),
    ("POST", "/api/incidents", INTAKE | {"photos": ["p"] * 6}),
    ("POST", "/api/incidents", [1]),
    ("POST", "/api/incidents", INTAKE | {"location_id": 77}),
    ("POST", "/api/incidents/10/resolve", {"resolver_id": 3}),  # 9
    ("POST", "/api/incidents/10/resolve", {"resolver_id": "?"}),
    ("POST", "/api/incidents/13/resolve", {}),
    ("POST", "/api/incidents/99/resolve", {}),
    ("PUT", "/api/users/2/status", {"is_active": "FALSE"}),  # 13
    ("PUT", "/api/users/2/role", {"role": "Admin"}),
    ("PUT", "/api/users/2/role", {"role": "boss"}),
    ("PUT", "/api/users/4/status", {"is_active": None}),
    ("PUT", "/api/notifications/60/read", None),  # 17
    ("PUT", "/api/notifications/60/read", None),
    ("PUT", "/api/notifications/64/read", None),
    ("PUT", "/api/notifications/99/read", None),
    ("PUT", "/api/incidents/10/assignments/20", None),  # 21
    ("PUT", "/api/incidents/12/assignments/20", None),
    ("POST", "/api/incidents/10/comments", {"user_id": 2, "comment_text": "hi", "is_internal": 1}),  # 23
    ("POST", "/api/incidents/10/comments", {"user_id": 2, "comment_text": 5}),
    ("POST", "/api/incidents/10/comments", {"user_id": 99, "comment_text": "hi"}),
    ("POST", "/api/incidents/12/photos", {"file_path": "f"}),  # 26
    ("POST", "/api/incidents/12/photos", {"file_path": ""}),
    ("POST", "/api/forum/threads", {"title": "T", "incident_id": 0, "content": None}),  # 28
    ("POST", "/api/forum/threads", {"title": "T" * 256}),
    ("POST", "/api/forum/threads/70/posts", {"user_id": 1, "content": "c", "is_anonymous": True}),  # 30
    ("POST", "/api/forum/threads/99/posts", {"content": "c"}),
]


def at(request: int) -> dt.datetime:
    return T3 + dt.timedelta(minutes=request)


@pytest.fixture(scope="module")
def t(spark):
    configure(spark)
    tables = Tables(spark, "unused")
    log = [(i, at(i), method, path, 7, None if body is None else json.dumps(body)) for i, (method, path, body) in enumerate(REQUESTS, 1)]
    rows = ROWS | {"api_requests": log + log[:1]}
    tables._cache = {name: spark.createDataFrame(rows[name], schema) for name, schema in SCHEMAS.items()}
    return tables


def values(df, *columns):
    return [tuple(row) if len(row) > 1 else row[0] for row in df.select(*(columns or df.columns)).collect()]


@pytest.mark.parametrize(
    ("filters", "found"),
    [
        ({}, [11, 12, 10, 13]), ({"type_id": "1abc"}, [10, 13]), ({"type_id": "abc"}, []), ({"type_id": ""}, [11, 12, 10, 13]),
        ({"is_public": "true"}, [10]), ({"is_public": "no"}, [11, 13]), ({"assigned_to": "3"}, [10, 13]), ({"status_id": "3", "severity_id": "4"}, [12]),
    ],
)
def test_search(t, filters, found):
    result = views.search_incidents(t.incidents, t.incident_types, t.locations, t.users, t.incident_assignments, **filters)
    assert values(result, "incident_id") == found


def test_incident_detail(t):
    detail = views.incident_detail(t.incidents, t.incident_types, t.locations, t.users, t.incident_assignments, t.incident_media)
    assert sorted(values(detail)) == [
        (10, "Lost", "Reported", "Medium", "Gate", "Bob", 3, "Cy", ["a", "b"], ["v"], []),
        (11, None, None, None, None, None, None, None, [], [], []),
        (12, "Medical", "Assigned", "Critical", "Hall", "Ann", None, None, ["p"], [], ["s"]),
        (13, "Lost", "Resolved", "Low", "Gate", None, 3, "Cy", [], [], []),
    ]


def test_views_in_their_order(t):
    assert values(views.photos_view(t.incident_media, t.users), "media_id", "uploader_name") == [(31, "Bob"), (32, "Bob"), (36, "Bob")]
    assert values(views.assignments_view(t.incident_assignments, t.users), "assignment_id") == [21, 20, 23, 22, 25]
    assert values(views.comments_public(t.incident_comments, t.users), "comment_id", "author_role") == [
        (44, "Admin"), (40, "Responder"), (45, "Admin"), (46, "Admin")
    ]
    assert values(views.comments_public(t.incident_comments, t.users, include_internal=True), "comment_id") == [41, 42, 44, 40, 45, 46]
    assert values(views.status_history_view(t.status_history, t.users), "history_id", "old_status_name", "new_status_name", "changed_by_name") == [
        (50, None, "Reported", "Bob"), (51, "Reported", "In Review", None), (55, "Reported", "In Review", "Ann"),
        (52, "In Review", "Assigned", "Ann"), (54, "Reported", None, "Ann"), (53, "Reported", "In Review", "Ann"),
    ]
    assert values(views.dimension_listings(t.incident_types, t.locations)) == [
        ("type", 1, "Lost", "Medium"), ("type", 4, "Medical", None), ("type", 2, "Noise", None), ("location", 1, "Gate", "North"), ("location", 2, "Hall", None)
    ]


def test_users_and_their_notifications(t):
    assert values(views.users_by_role(t.users), "user_id") == [1, 2]
    assert values(views.users_by_role(t.users, "User", active_only=False), "user_id") == [2, 4]
    unread = views.notifications_view(t.notifications, t.incidents, t.incident_types)
    assert values(unread, "notification_id", "incident_description", "type_name") == [(61, None, None), (60, "bag", "Lost")]
    assert values(views.notifications_view(t.notifications, t.incidents, t.incident_types, unread_only=False), "notification_id") == [61, 62, 64, 60]


def test_thread_posts(spark, t):
    reactions = spark.createDataFrame(
        [(80, 1, "like"), (80, 2, "dislike"), (80, 3, "like"), (81, 1, "dislike")], "post_id long, user_id long, reaction_type string"
    )
    columns = ("post_id", "author_name", "likes_count", "dislikes_count", "user_reaction")
    assert values(forum.thread_posts(t.forum_posts, t.users, reactions, viewer_id=1), *columns) == [
        (81, None, 0, 1, "dislike"), (80, "Bob", 2, 1, "like"), (82, "Ann", 0, 0, None), (83, None, 0, 0, None)
    ]
    assert values(forum.thread_posts(t.forum_posts, t.users, reactions), "user_reaction") == [None] * 4


def test_validators(t):
    assert sorted(values(integrity.check_fk_all(t))) == [
        ("forum_posts", 81, "user_id", 9), ("forum_posts", 83, "thread_id", 98), ("forum_threads", 71, "user_id", 9),
        ("incident_assignments", 24, "assigned_to", 8), ("incident_comments", 43, "user_id", 9),
        ("incident_media", 34, "uploaded_by", 9), ("incident_media", 35, "uploaded_by", 9), ("incident_types", 2, "default_severity_level", 9),
        ("incidents", 11, "reported_by", 9), ("incidents", 11, "severity_id", 5), ("incidents", 11, "type_id", 7),
        ("notifications", 61, "incident_id", 99), ("status_history", 51, "changed_by", 9), ("status_history", 53, "incident_id", 99),
        ("status_history", 54, "new_status_id", 7),
    ]
    assert sorted(values(integrity.check_domain_all(t))) == [
        ("forum_posts", 83, "post_text", "not_null"), ("forum_threads", 71, "title", "not_null"), ("notifications", 62, "notification_type", "enum"),
        ("users", 5, "email", "not_null"), ("users", 5, "name", "max_length"), ("users", 5, "password_hash", "not_null"), ("users", 5, "role", "enum"),
    ]
    assert values(integrity.check_unique_all(t)) == [("users", "email", "a@campus.example.edu", 2)]
