"""Dashboard queries against their reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest

from caseflow.plans import analytics as A
from caseflow.sources.tables import Tables

TABLES = ("incidents", "incident_types", "locations", "users", "incident_assignments", "incident_media",
          "forum_threads", "forum_posts")

CASES = {
    "overall_stats": (lambda t: A.overall_stats(t.incidents), A.OVERALL_STATS_SQL, False),
    "location_hotspots": (lambda t: A.location_hotspots(t.locations, t.incidents), A.LOCATION_HOTSPOTS_SQL, True),
    "stats_by_type": (lambda t: A.stats_by_type(t.incident_types, t.incidents), A.STATS_BY_TYPE_SQL, True),
    "daily_trend": (lambda t: A.daily_trend(t.incidents), A.DAILY_TREND_SQL, True),
    "type_share": (lambda t: A.type_share(t.incidents), A.TYPE_SHARE_SQL, False),
    "severity_distribution": (lambda t: A.severity_distribution(t.incidents), A.SEVERITY_DISTRIBUTION_SQL, True),
    "status_distribution": (lambda t: A.status_distribution(t.incidents), A.STATUS_DISTRIBUTION_SQL, True),
    "resolution_times": (lambda t: A.resolution_times(t.incidents, t.incident_types), A.RESOLUTION_TIMES_SQL, False),
    "top_reporters": (lambda t: A.top_reporters(t.users, t.incidents), A.TOP_REPORTERS_SQL, True),
    "top_assignees": (lambda t: A.top_assignees(t.users, t.incident_assignments), A.TOP_ASSIGNEES_SQL, True),
    "incidents_by_weekday": (lambda t: A.incidents_by_weekday(t.incidents), A.INCIDENTS_BY_WEEKDAY_SQL, True),
    "incidents_by_hour": (lambda t: A.incidents_by_hour(t.incidents), A.INCIDENTS_BY_HOUR_SQL, True),
    "attachment_stats": (lambda t: A.attachment_stats(t.incident_types, t.incidents, t.incident_media), A.ATTACHMENT_STATS_SQL, False),
    "threads_per_day": (lambda t: A.threads_per_day(t.forum_threads), A.THREADS_PER_DAY_SQL, True),
    "posts_per_day": (lambda t: A.posts_per_day(t.forum_posts), A.POSTS_PER_DAY_SQL, True),
    "public_ratio": (lambda t: A.public_ratio(t.incidents), A.PUBLIC_RATIO_SQL, False),
    "thread_list": (lambda t: A.thread_list(t.forum_threads, t.forum_posts, t.users), A.THREAD_LIST_SQL, True),
    "forum_activity_by_incident": (
        lambda t: A.forum_activity_by_incident(t.forum_threads, t.forum_posts, t.incidents),
        A.FORUM_ACTIVITY_BY_INCIDENT_SQL, False,
    ),
    "legacy_credential_audit": (lambda t: A.legacy_credential_audit(t.users), A.LEGACY_CREDENTIAL_AUDIT_SQL, False),
    "email_domain_check": (lambda t: A.email_domain_check(t.users), A.EMAIL_DOMAIN_CHECK_SQL, False),
}


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def _rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf001, duck, name):
    build, sql, ordered = CASES[name]
    got = _rows(build(Tables(spark, sf001)).collect())
    want = _rows(duck.execute(sql).fetchall())
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert got == want
