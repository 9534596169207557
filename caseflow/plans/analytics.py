"""Operational analytics over incidents, users, media and the forum.

Pattern used throughout: aggregate the fact table first (partial aggregation per task makes hot
keys such as one busy reporter harmless), then join the small result to its dimension. Joining a
small dimension as the preserved side of an outer join to a big fact would force a full shuffle
and sort of the fact; aggregating first leaves one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.numeric import (
    micros_between,
    percentage,
    rounded_decimal,
    rounded_mean,
)
from caseflow.functions.text import ends_with_any, is_hashed_credential
from caseflow.operators.codes import severity_codes, status_codes
from caseflow.schema import (
    ALLOWED_EMAIL_SUFFIXES,
    STATUS_ASSIGNED,
    STATUS_REJECTED,
    STATUS_REPORTED,
    STATUS_RESOLVED,
    TYPE_HARASSMENT,
    TYPE_LOST,
    TYPE_MEDICAL,
    TYPE_REPAIR,
)



def _sev():
    return F.col("severity_id")


def _status():
    return F.col("current_status_id")


def _known_severity():
    return _sev().between(1, 4)


def overall_stats(incidents: DataFrame) -> DataFrame:
    """Dashboard totals over incidents with a known status (1..5); one row."""
    resolved = _status() == STATUS_RESOLVED
    return incidents.filter(_status().between(1, 5)).agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.count_if(_status() == STATUS_REPORTED).alias("reported_count"),
        F.count_if(_status() == STATUS_ASSIGNED).alias("assigned_count"),
        F.count_if(resolved).alias("resolved_count"),
        F.count_if(_status() == STATUS_REJECTED).alias("rejected_count"),
        (F.avg(F.when(resolved, micros_between(F.col("reported_time"), F.col("last_updated_time")))) / F.lit(3.6e9)).alias(
            "avg_resolution_time_hours"
        ),
    )


def _severity_sums(incidents: DataFrame, key: str) -> DataFrame:
    """Per key: incident count, sum and count of known severities (for exact means)."""
    return incidents.groupBy(key).agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.sum(F.when(_known_severity(), _sev())).alias("_sev_sum"),
        F.count(F.when(_known_severity(), _sev())).alias("_sev_n"),
    )


def location_hotspots(locations: DataFrame, incidents: DataFrame) -> DataFrame:
    """Incidents and mean severity per location; every location listed, busiest first."""
    per_location = _severity_sums(incidents.filter(F.col("location_id").isNotNull()), "location_id")
    return (
        locations.select("location_id", "location_name", "building")
        .join(per_location, "location_id", "left")
        .select(
            "location_id",
            "location_name",
            "building",
            F.coalesce("incident_count", F.lit(0)).cast("long").alias("incident_count"),
            rounded_mean(F.col("_sev_sum"), F.col("_sev_n")).alias("avg_severity"),
        )
        .orderBy(F.desc("incident_count"), F.asc("location_id"))
    )


def stats_by_type(incident_types: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per type: total, resolved, rejected and resolution rate (NULL rate for an empty type)."""
    per_type = incidents.filter(F.col("type_id").isNotNull()).groupBy("type_id").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(_status() == STATUS_RESOLVED).alias("resolved_count"),
        F.count_if(_status() == STATUS_REJECTED).alias("rejected_count"),
    )
    zero = F.lit(0).cast("long")
    return (
        incident_types.select("type_id", "type_name")
        .join(per_type, "type_id", "left")
        .select(
            "type_id",
            "type_name",
            F.coalesce("total_count", zero).alias("total_count"),
            F.coalesce("resolved_count", zero).alias("resolved_count"),
            F.coalesce("rejected_count", zero).alias("rejected_count"),
        )
        .withColumn("resolution_rate", percentage(F.col("resolved_count"), F.col("total_count")))
        .orderBy(F.desc("total_count"), F.asc("type_id"))
    )


def daily_trend(incidents: DataFrame, days: int = 30) -> DataFrame:
    """Incidents and mean severity per report day, the newest ``days`` groups (NULL day first)."""
    per_day = _severity_sums(incidents.withColumn("report_date", F.to_date("reported_time")), "report_date")
    return (
        per_day.orderBy(F.desc_nulls_first("report_date"))
        .limit(days)
        .select(
            "report_date",
            "incident_count",
            rounded_mean(F.col("_sev_sum"), F.col("_sev_n")).alias("avg_severity"),
        )
    )


def type_share(incidents: DataFrame) -> DataFrame:
    """Percent of all incidents that are medical, repair, lost/stolen and harassment; one row."""
    counted = incidents.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("type_id") == t).alias(f"c{t}") for t in (TYPE_MEDICAL, TYPE_REPAIR, TYPE_LOST, TYPE_HARASSMENT)],
    )

    def share(t: int) -> F.Column:
        return F.coalesce(percentage(F.col(f"c{t}"), F.col("n")), F.lit(0.0))

    return counted.select(
        share(TYPE_MEDICAL).alias("medical_percentage"),
        share(TYPE_REPAIR).alias("maintenance_percentage"),
        share(TYPE_LOST).alias("theft_percentage"),
        share(TYPE_HARASSMENT).alias("harassment_percentage"),
        F.col("n").alias("total_incidents"),
    )


def _distribution(codes: DataFrame, incidents: DataFrame, fact_key: str, code_key: str) -> DataFrame:
    counts = incidents.filter(F.col(fact_key).isNotNull()).groupBy(F.col(fact_key).alias(code_key)).agg(
        F.count(F.lit(1)).alias("count")
    )
    total = incidents.agg(F.count(F.lit(1))).scalar()
    return (
        codes.join(counts, code_key, "left")
        .withColumn("count", F.coalesce("count", F.lit(0).cast("long")))
        .withColumn("percentage", percentage(F.col("count"), total))
    )


def severity_distribution(incidents: DataFrame) -> DataFrame:
    """Incidents per severity level with share of all incidents (NULL severity in the total)."""
    codes = severity_codes(incidents.sparkSession)
    return (
        _distribution(codes, incidents, "severity_id", "severity_id")
        .select("severity_id", "severity_name", "priority_score", "count", "percentage")
        .orderBy("priority_score")
    )


def status_distribution(incidents: DataFrame) -> DataFrame:
    """Incidents per status with share of all incidents."""
    codes = status_codes(incidents.sparkSession)
    return (
        _distribution(codes, incidents, "current_status_id", "status_id")
        .select("status_id", "status_name", "count", "percentage")
        .orderBy("status_id")
    )


def resolution_times(incidents: DataFrame, incident_types: DataFrame) -> DataFrame:
    """Mean seconds from report to last update over resolved incidents, per type that has any."""
    per_type = (
        incidents.filter(_status() == STATUS_RESOLVED)
        .groupBy("type_id")
        .agg(F.avg(micros_between(F.col("reported_time"), F.col("last_updated_time"))).alias("_avg_us"))
    )
    return per_type.join(F.broadcast(incident_types.select("type_id", "type_name")), "type_id").select(
        "type_id", "type_name", (F.col("_avg_us") / F.lit(1e6)).alias("avg_resolution_seconds")
    )


def _top_users(counts: DataFrame, users: DataFrame, k: int) -> DataFrame:
    return (
        counts.join(users.select("user_id", "name"), "user_id")
        .select("user_id", "name", "count")
        .orderBy(F.desc("count"), F.asc("user_id"))
        .limit(k)
    )


def top_reporters(users: DataFrame, incidents: DataFrame, k: int = 10) -> DataFrame:
    """The k users who reported most incidents (ties by user id)."""
    counts = incidents.groupBy(F.col("reported_by").alias("user_id")).agg(F.count(F.lit(1)).alias("count"))
    return _top_users(counts, users, k)


def top_assignees(users: DataFrame, assignments: DataFrame, k: int = 10) -> DataFrame:
    """The k users with most assignments, active or not (ties by user id)."""
    counts = assignments.groupBy(F.col("assigned_to").alias("user_id")).agg(F.count(F.lit(1)).alias("count"))
    return _top_users(counts, users, k)


def incidents_by_weekday(incidents: DataFrame) -> DataFrame:
    """Incidents per UTC weekday of report: full English name, Sunday = 0."""
    ts = F.col("reported_time")
    return (
        incidents.groupBy(
            F.date_format(ts, "EEEE").alias("day_name"), (F.dayofweek(ts) - 1).cast("long").alias("dow")
        )
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_last("dow"))
    )


def incidents_by_hour(incidents: DataFrame) -> DataFrame:
    """Incidents per UTC hour of report (absent hours absent)."""
    return (
        incidents.groupBy(F.hour("reported_time").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_last("hour_of_day"))
    )


def attachment_stats(incident_types: DataFrame, incidents: DataFrame, media: DataFrame) -> DataFrame:
    """Per type: photos, videos and audio files attached to its incidents.

    Each media row is counted once (media ids are unique), so the three distinct counts become
    one pre-aggregation per incident instead of three distinct aggregates over a fan-out join.
    """
    kinds = ("photo", "video", "audio")
    per_incident = (
        media.filter(F.col("incident_id").isNotNull() & F.col("media_kind").isin(*kinds))
        .groupBy("incident_id")
        .agg(*[F.count_if(F.col("media_kind") == k).alias(f"{k}_count") for k in kinds])
    )
    per_type = (
        per_incident.join(incidents.select("incident_id", "type_id"), "incident_id")
        .groupBy("type_id")
        .agg(*[F.sum(f"{k}_count").alias(f"{k}_count") for k in kinds])
    )
    zero = F.lit(0).cast("long")
    return incident_types.select("type_id", "type_name").join(per_type, "type_id", "left").select(
        "type_id", "type_name", *[F.coalesce(f"{k}_count", zero).alias(f"{k}_count") for k in kinds]
    )


def _per_day(df: DataFrame, count_name: str, days: int) -> DataFrame:
    return (
        df.groupBy(F.date_format("created_at", "yyyy-MM-dd").alias("date"))
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.desc_nulls_first("date"))
        .limit(days)
    )


def threads_per_day(threads: DataFrame, days: int = 15) -> DataFrame:
    """Threads created per UTC day, newest ``days`` days that have threads."""
    return _per_day(threads, "thread_count", days)


def posts_per_day(posts: DataFrame, days: int = 15) -> DataFrame:
    """Posts created per UTC day, newest ``days`` days that have posts."""
    return _per_day(posts, "post_count", days)


def public_ratio(incidents: DataFrame) -> DataFrame:
    """Incidents per is_public value (NULL its own row) with share of all."""
    total = incidents.agg(F.count(F.lit(1))).scalar()
    return (
        incidents.groupBy("is_public")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("percentage", percentage(F.col("count"), total))
        .orderBy(F.desc_nulls_last("is_public"))
    )


def post_counts(posts: DataFrame) -> DataFrame:
    """thread_id, post_count, last_post_at per thread (partial aggregation handles megathreads)."""
    return posts.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("post_count"), F.max("created_at").alias("last_post_at")
    )


def thread_list(threads: DataFrame, posts: DataFrame, users: DataFrame) -> DataFrame:
    """Threads newest first with author name and post count."""
    authors = users.select(F.col("user_id"), F.col("name").alias("author_name"))
    return (
        threads.join(authors, "user_id", "left")
        .join(post_counts(posts).select("thread_id", "post_count"), "thread_id", "left")
        .select(
            "thread_id", "user_id", "title", "created_at", "is_anonymous", "incident_id", "author_name",
            F.coalesce("post_count", F.lit(0).cast("long")).alias("post_count"),
        )
        .orderBy(F.desc_nulls_first("created_at"), F.desc("thread_id"))
    )


def forum_activity_by_incident(threads: DataFrame, posts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per incident named by forum threads: threads, posts and latest post time."""
    linked = threads.filter(F.col("incident_id").isNotNull()).join(
        incidents.select("incident_id"), "incident_id", "left_semi"
    )
    return (
        linked.select("thread_id", "incident_id")
        .join(post_counts(posts), "thread_id", "left")
        .groupBy("incident_id")
        .agg(
            F.count(F.lit(1)).alias("thread_count"),
            F.coalesce(F.sum("post_count"), F.lit(0)).cast("long").alias("post_count"),
            F.max("last_post_at").alias("last_post_at"),
        )
    )


def legacy_credential_audit(users: DataFrame) -> DataFrame:
    """Per stored role: users, users whose credential is not in hashed form, and their share."""
    legacy = ~is_hashed_credential(F.col("password_hash"))
    return (
        users.groupBy("role")
        .agg(F.count(F.lit(1)).alias("users_total"), F.count_if(legacy).alias("legacy_count"))
        .withColumn("legacy_share", F.col("legacy_count") / F.col("users_total"))
    )


def email_domain_check(users: DataFrame, suffixes: tuple[str, ...] = ALLOWED_EMAIL_SUFFIXES) -> DataFrame:
    """Users whose e-mail ends with none of the allowed suffixes (case-sensitive, untrimmed)."""
    return users.filter(~ends_with_any(F.col("email"), suffixes)).select("user_id", "email", "role")


def build_incident_analytics(
    incident_types: DataFrame, incidents: DataFrame, as_of: dt.datetime | None = None
) -> DataFrame:
    """Per-type analytics row: mean resolving hours, success rate, computation time."""
    resolved = _status() == STATUS_RESOLVED
    per_type = incidents.filter(F.col("type_id").isNotNull()).groupBy("type_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(resolved).alias("_resolved"),
        F.avg(
            F.when(resolved, micros_between(F.col("reported_time"), F.col("last_updated_time")))
        ).alias("_avg_us"),
    )
    stamp = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return incident_types.select("type_id").join(per_type, "type_id", "left").select(
        "type_id",
        (F.col("_avg_us") / F.lit(3.6e9)).alias("avg_resolving_hours"),
        rounded_decimal(F.col("_resolved"), F.col("_n")).alias("success_rate"),
        stamp.alias("last_computed_time"),
    )



# Reference SQL (DuckDB dialect, tables registered as views under their names, session time zone
# UTC). Shares and means use the same integer rounding as the DataFrame code:
# round(100 * a / b, 2) = ((20000 * a + b) // (2 * b)) / 100.

OVERALL_STATS_SQL = """
SELECT count(*) AS total_incidents,
       count(*) FILTER (WHERE current_status_id = 1) AS reported_count,
       count(*) FILTER (WHERE current_status_id = 3) AS assigned_count,
       count(*) FILTER (WHERE current_status_id = 4) AS resolved_count,
       count(*) FILTER (WHERE current_status_id = 5) AS rejected_count,
       avg(CASE WHEN current_status_id = 4 THEN epoch_us(last_updated_time) - epoch_us(reported_time) END) / 3.6e9
           AS avg_resolution_time_hours
FROM incidents
WHERE current_status_id BETWEEN 1 AND 5
"""

LOCATION_HOTSPOTS_SQL = """
SELECT l.location_id, l.location_name, l.building, coalesce(a.n, 0) AS incident_count,
       CASE WHEN a.c > 0 THEN ((200 * a.s + a.c) // (2 * a.c)) / 100.0 END AS avg_severity
FROM locations l
LEFT JOIN (SELECT location_id, count(*) AS n,
                  sum(severity_id) FILTER (WHERE severity_id BETWEEN 1 AND 4) AS s,
                  count(*) FILTER (WHERE severity_id BETWEEN 1 AND 4) AS c
           FROM incidents GROUP BY location_id) a USING (location_id)
ORDER BY incident_count DESC, location_id
"""

STATS_BY_TYPE_SQL = """
SELECT t.type_id, t.type_name, coalesce(a.n, 0) AS total_count, coalesce(a.r, 0) AS resolved_count,
       coalesce(a.j, 0) AS rejected_count,
       CASE WHEN a.n > 0 THEN ((20000 * a.r + a.n) // (2 * a.n)) / 100.0 END AS resolution_rate
FROM incident_types t
LEFT JOIN (SELECT type_id, count(*) AS n, count(*) FILTER (WHERE current_status_id = 4) AS r,
                  count(*) FILTER (WHERE current_status_id = 5) AS j
           FROM incidents GROUP BY type_id) a USING (type_id)
ORDER BY total_count DESC, type_id
"""

DAILY_TREND_SQL = """
SELECT report_date, n AS incident_count,
       CASE WHEN c > 0 THEN ((200 * s + c) // (2 * c)) / 100.0 END AS avg_severity
FROM (SELECT CAST(reported_time AS DATE) AS report_date, count(*) AS n,
             sum(severity_id) FILTER (WHERE severity_id BETWEEN 1 AND 4) AS s,
             count(*) FILTER (WHERE severity_id BETWEEN 1 AND 4) AS c
      FROM incidents GROUP BY 1)
ORDER BY report_date DESC NULLS FIRST
LIMIT 30
"""

TYPE_SHARE_SQL = """
SELECT CASE WHEN n = 0 THEN 0.0 ELSE ((20000 * m + n) // (2 * n)) / 100.0 END AS medical_percentage,
       CASE WHEN n = 0 THEN 0.0 ELSE ((20000 * r + n) // (2 * n)) / 100.0 END AS maintenance_percentage,
       CASE WHEN n = 0 THEN 0.0 ELSE ((20000 * l + n) // (2 * n)) / 100.0 END AS theft_percentage,
       CASE WHEN n = 0 THEN 0.0 ELSE ((20000 * h + n) // (2 * n)) / 100.0 END AS harassment_percentage,
       n AS total_incidents
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE type_id = 4) AS m, count(*) FILTER (WHERE type_id = 3) AS r,
             count(*) FILTER (WHERE type_id = 1) AS l, count(*) FILTER (WHERE type_id = 2) AS h
      FROM incidents)
"""

SEVERITY_DISTRIBUTION_SQL = """
WITH codes(severity_id, severity_name) AS (VALUES (1, 'Low'), (2, 'Medium'), (3, 'High'), (4, 'Critical')),
     total AS (SELECT count(*) AS n FROM incidents),
     counted AS (SELECT severity_id, count(*) AS k FROM incidents GROUP BY severity_id)
SELECT codes.severity_id, codes.severity_name, CAST(codes.severity_id AS INTEGER) AS priority_score,
       coalesce(k, 0) AS count,
       CASE WHEN total.n > 0 THEN ((20000 * coalesce(k, 0) + total.n) // (2 * total.n)) / 100.0 END AS percentage
FROM codes LEFT JOIN counted USING (severity_id), total
ORDER BY priority_score
"""

STATUS_DISTRIBUTION_SQL = """
WITH codes(status_id, status_name) AS (
         VALUES (1, 'Reported'), (2, 'In Review'), (3, 'Assigned'), (4, 'Resolved'), (5, 'Rejected')),
     total AS (SELECT count(*) AS n FROM incidents),
     counted AS (SELECT current_status_id AS status_id, count(*) AS k FROM incidents GROUP BY 1)
SELECT codes.status_id, codes.status_name, coalesce(k, 0) AS count,
       CASE WHEN total.n > 0 THEN ((20000 * coalesce(k, 0) + total.n) // (2 * total.n)) / 100.0 END AS percentage
FROM codes LEFT JOIN counted USING (status_id), total
ORDER BY status_id
"""

RESOLUTION_TIMES_SQL = """
SELECT i.type_id, t.type_name, avg(epoch_us(last_updated_time) - epoch_us(reported_time)) / 1e6 AS avg_resolution_seconds
FROM incidents i JOIN incident_types t USING (type_id)
WHERE current_status_id = 4
GROUP BY i.type_id, t.type_name
"""

TOP_REPORTERS_SQL = """
SELECT u.user_id, u.name, c.n AS count
FROM (SELECT reported_by AS user_id, count(*) AS n FROM incidents GROUP BY 1) c JOIN users u USING (user_id)
ORDER BY count DESC, user_id
LIMIT 10
"""

TOP_ASSIGNEES_SQL = """
SELECT u.user_id, u.name, c.n AS count
FROM (SELECT assigned_to AS user_id, count(*) AS n FROM incident_assignments GROUP BY 1) c JOIN users u USING (user_id)
ORDER BY count DESC, user_id
LIMIT 10
"""

INCIDENTS_BY_WEEKDAY_SQL = """
SELECT dayname(reported_time) AS day_name, CAST(extract(dow FROM reported_time) AS BIGINT) AS dow, count(*) AS count
FROM incidents GROUP BY 1, 2 ORDER BY dow NULLS LAST
"""

INCIDENTS_BY_HOUR_SQL = """
SELECT CAST(extract(hour FROM reported_time) AS INTEGER) AS hour_of_day, count(*) AS count
FROM incidents GROUP BY 1 ORDER BY 1 NULLS LAST
"""

ATTACHMENT_STATS_SQL = """
SELECT t.type_id, t.type_name, coalesce(x.p, 0) AS photo_count, coalesce(x.v, 0) AS video_count,
       coalesce(x.a, 0) AS audio_count
FROM incident_types t
LEFT JOIN (SELECT i.type_id,
                  count(DISTINCT m.media_id) FILTER (WHERE m.media_kind = 'photo') AS p,
                  count(DISTINCT m.media_id) FILTER (WHERE m.media_kind = 'video') AS v,
                  count(DISTINCT m.media_id) FILTER (WHERE m.media_kind = 'audio') AS a
           FROM incident_media m JOIN incidents i USING (incident_id) GROUP BY i.type_id) x USING (type_id)
"""

THREADS_PER_DAY_SQL = """
SELECT strftime(created_at, '%Y-%m-%d') AS date, count(*) AS thread_count
FROM forum_threads GROUP BY 1 ORDER BY 1 DESC NULLS FIRST LIMIT 15
"""

POSTS_PER_DAY_SQL = """
SELECT strftime(created_at, '%Y-%m-%d') AS date, count(*) AS post_count
FROM forum_posts GROUP BY 1 ORDER BY 1 DESC NULLS FIRST LIMIT 15
"""

PUBLIC_RATIO_SQL = """
SELECT is_public, count(*) AS count, ((20000 * count(*) + any_value(n)) // (2 * any_value(n))) / 100.0 AS percentage
FROM incidents, (SELECT count(*) AS n FROM incidents) total
GROUP BY is_public
"""

THREAD_LIST_SQL = """
SELECT t.thread_id, t.user_id, t.title, t.created_at, t.is_anonymous, t.incident_id, u.name AS author_name,
       coalesce(p.n, 0) AS post_count
FROM forum_threads t
LEFT JOIN users u USING (user_id)
LEFT JOIN (SELECT thread_id, count(*) AS n FROM forum_posts GROUP BY 1) p USING (thread_id)
ORDER BY t.created_at DESC NULLS FIRST, t.thread_id DESC
"""

FORUM_ACTIVITY_BY_INCIDENT_SQL = """
SELECT t.incident_id, count(*) AS thread_count, coalesce(sum(p.n), 0) AS post_count, max(p.last_at) AS last_post_at
FROM forum_threads t
LEFT JOIN (SELECT thread_id, count(*) AS n, max(created_at) AS last_at FROM forum_posts GROUP BY 1) p USING (thread_id)
WHERE t.incident_id IN (SELECT incident_id FROM incidents)
GROUP BY t.incident_id
"""

LEGACY_CREDENTIAL_AUDIT_SQL = """
SELECT role, count(*) AS users_total,
       count(*) FILTER (WHERE NOT coalesce(starts_with(password_hash, '$2'), false)) AS legacy_count,
       count(*) FILTER (WHERE NOT coalesce(starts_with(password_hash, '$2'), false)) / count(*) AS legacy_share
FROM users GROUP BY role
"""

EMAIL_DOMAIN_CHECK_SQL = """
SELECT user_id, email, role FROM users
WHERE NOT coalesce(ends_with(email, '@campus.example.edu') OR ends_with(email, '@ugrad.campus.example.edu')
                   OR ends_with(email, '@cs.campus.example.edu') OR ends_with(email, '@patrol.example.org'), false)
"""
