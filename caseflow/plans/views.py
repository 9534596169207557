"""Enriched, filterable read views over the snapshot tables.

Dimension lookups of fixed size (types, locations, status and severity codes) are broadcast
explicitly; lookups into ``users`` and other growing tables are plain joins so adaptive
execution picks broadcast or shuffle from the measured size. Orders follow the application's
conventions: descending sorts put NULL first, ascending sorts put NULL last, and every order
ends with the row key so results are deterministic.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.operators.codes import with_severity_name, with_status_name

INCIDENT_COLUMNS = (
    "incident_id", "reported_by", "type_id", "location_id", "is_public", "severity_id",
    "current_status_id", "description", "reported_time", "last_updated_time",
)


def query_int(text: str | None) -> int | None | bool:
    """Leading-integer value of a query-string parameter: None when absent or '', False when
    the text has no leading digits (the filter then matches nothing)."""
    if text is None or text == "":
        return None
    m = re.match(r"^\s*([+-]?\d+)", str(text))
    return int(m.group(1)) if m else False


def _match(column: str, value: int | bool) -> Column:
    if value is False:
        return F.lit(False)
    return F.col(column) == F.lit(value)


def enrich_incidents(incidents: DataFrame, incident_types: DataFrame, locations: DataFrame, users: DataFrame) -> DataFrame:
    """Incidents with type, severity, status, location and reporter names (NULL when not found)."""
    types = incident_types.select(F.col("type_id").alias("__type_key"), "type_name")
    places = locations.select(F.col("location_id").alias("__location_key"), "location_name")
    reporters = users.select(F.col("user_id").alias("__reporter_key"), F.col("name").alias("reporter_name"))
    out = incidents.join(F.broadcast(types), F.col("type_id") == F.col("__type_key"), "left")
    out = with_severity_name(out, "severity_id")
    out = with_status_name(out, "current_status_id", "status_name")
    out = out.join(F.broadcast(places), F.col("location_id") == F.col("__location_key"), "left")
    out = out.join(reporters, F.col("reported_by") == F.col("__reporter_key"), "left")
    return out.drop("__type_key", "__location_key", "__reporter_key")


def search_incidents(
    incidents: DataFrame,
    incident_types: DataFrame,
    locations: DataFrame,
    users: DataFrame,
    assignments: DataFrame,
    status_id: str | None = None,
    type_id: str | None = None,
    severity_id: str | None = None,
    location_id: str | None = None,
    assigned_to: str | None = None,
    reported_by: str | None = None,
    is_public: str | None = None,
) -> DataFrame:
    """Incident search: each given parameter (text, as in a query string) adds one predicate."""
    kept = incidents
    for column, text in (
        ("current_status_id", status_id), ("type_id", type_id), ("severity_id", severity_id),
        ("location_id", location_id), ("reported_by", reported_by),
    ):
        value = query_int(text)
        if value is not None:
            kept = kept.filter(_match(column, value))
    assignee = query_int(assigned_to)
    if assignee is not None:
        active = assignments.filter((F.col("is_active") == F.lit(True)) & _match("assigned_to", assignee))
        kept = kept.join(active.select("incident_id"), "incident_id", "left_semi")
    if is_public is not None and is_public != "":
        kept = kept.filter(F.col("is_public") == F.lit(is_public == "true"))
    return (
        enrich_incidents(kept, incident_types, locations, users)
        .select(*INCIDENT_COLUMNS, "type_name", "severity_name", "status_name", "location_name", "reporter_name")
        .orderBy(F.desc_nulls_first("reported_time"), F.desc("incident_id"))
    )


def _recency(time_col: str, id_col: str) -> Column:
    """Ordering key for 'latest by (time, id)' with NULL times oldest."""
    return F.struct(F.col(time_col).isNotNull(), F.col(time_col), F.col(id_col))


def current_active_assignment(assignments: DataFrame) -> DataFrame:
    """Per incident: the latest active assignment (incident_id, assignment_id, assigned_to)."""
    latest = F.max_by(F.struct("assignment_id", "assigned_to"), _recency("assigned_time", "assignment_id"))
    return (
        assignments.filter((F.col("is_active") == F.lit(True)) & F.col("incident_id").isNotNull())
        .groupBy("incident_id")
        .agg(latest.alias("_a"))
        .select("incident_id", "_a.assignment_id", "_a.assigned_to")
    )


def media_lists(media: DataFrame) -> DataFrame:
    """Per incident: file paths of its photos, videos and audios, each ordered by media id."""

    def paths(kind: str) -> Column:
        items = F.collect_list(F.when(F.col("media_kind") == kind, F.struct("media_id", "file_path")))
        return F.transform(F.array_sort(items), lambda s: s["file_path"]).alias(f"{kind}s")

    return media.filter(F.col("incident_id").isNotNull()).groupBy("incident_id").agg(
        paths("photo"), paths("video"), paths("audio")
    )


def incident_detail(
    incidents: DataFrame,
    incident_types: DataFrame,
    locations: DataFrame,
    users: DataFrame,
    assignments: DataFrame,
    media: DataFrame,
) -> DataFrame:
    """One enriched row per incident with its current assignee and media lists."""
    assignees = users.select(F.col("user_id").alias("__assignee_key"), F.col("name").alias("assignee_name"))
    empty = F.array().cast("array<string>")
    return (
        enrich_incidents(incidents, incident_types, locations, users)
        .join(current_active_assignment(assignments).drop("assignment_id"), "incident_id", "left")
        .join(assignees, F.col("assigned_to") == F.col("__assignee_key"), "left")
        .join(media_lists(media), "incident_id", "left")
        .select(
            "incident_id", "type_name", "status_name", "severity_name", "location_name", "reporter_name",
            "assigned_to", "assignee_name",
            F.coalesce("photos", empty).alias("photos"),
            F.coalesce("videos", empty).alias("videos"),
            F.coalesce("audios", empty).alias("audios"),
        )
    )


def status_history_view(history: DataFrame, users: DataFrame) -> DataFrame:
    """History rows with status names and author name, oldest first per incident."""
    authors = users.select(F.col("user_id").alias("__author_key"), F.col("name").alias("changed_by_name"))
    out = with_status_name(history, "old_status_id", "old_status_name")
    out = with_status_name(out, "new_status_id", "new_status_name")
    return (
        out.join(authors, F.col("changed_by") == F.col("__author_key"), "left")
        .select(
            "history_id", "incident_id", "old_status_name", "new_status_name", "changed_by",
            "changed_by_name", "change_time",
        )
        .orderBy(F.asc_nulls_last("incident_id"), F.asc_nulls_last("change_time"), F.asc("history_id"))
    )


def comments_public(comments: DataFrame, users: DataFrame, include_internal: bool = False) -> DataFrame:
    """Comments with author name and role; internal ones only when asked for."""
    kept = comments if include_internal else comments.filter(F.col("is_internal") == F.lit(False))
    authors = users.select("user_id", F.col("name").alias("author_name"), F.col("role").alias("author_role"))
    return (
        kept.join(authors, "user_id")
        .select(
            "comment_id", "incident_id", "user_id", "comment_text", "is_internal", "is_admin_comment",
            "comment_time", "author_name", "author_role",
        )
        .orderBy(F.asc_nulls_last("incident_id"), F.asc_nulls_last("comment_time"), F.asc("comment_id"))
    )


def assignments_view(assignments: DataFrame, users: DataFrame) -> DataFrame:
    """Assignments with assignee name and role, newest first per incident."""
    people = users.select(
        F.col("user_id").alias("assigned_to"), F.col("name").alias("assignee_name"), F.col("role").alias("assignee_role")
    )
    return (
        assignments.join(people, "assigned_to")
        .select(
            "assignment_id", "incident_id", "assigned_to", "assignee_name", "assignee_role", "assigned_time",
            "is_active",
        )
        .orderBy(F.asc_nulls_last("incident_id"), F.desc_nulls_first("assigned_time"), F.desc("assignment_id"))
    )


def photos_view(media: DataFrame, users: DataFrame) -> DataFrame:
    """Photos with uploader name, newest first per incident."""
    people = users.select(F.col("user_id").alias("uploaded_by"), F.col("name").alias("uploader_name"))
    return (
        media.filter(F.col("media_kind") == "photo")
        .join(people, "uploaded_by")
        .select("media_id", "incident_id", "uploaded_by", "uploader_name", "uploaded_time", "file_path")
        .orderBy(F.asc_nulls_last("incident_id"), F.desc_nulls_first("uploaded_time"), F.desc("media_id"))
    )


def notifications_view(
    notifications: DataFrame, incidents: DataFrame, incident_types: DataFrame, unread_only: bool = True
) -> DataFrame:
    """Notifications of users with the incident's description and type name."""
    kept = notifications.filter(F.col("user_id").isNotNull())
    if unread_only:
        kept = kept.filter(F.col("is_read") == F.lit(False))
    about = incidents.select(
        F.col("incident_id").alias("__incident_key"), F.col("description").alias("incident_description"),
        F.col("type_id").alias("__type_id"),
    )
    types = incident_types.select(F.col("type_id").alias("__type_key"), "type_name")
    return (
        kept.join(about, F.col("incident_id") == F.col("__incident_key"), "left")
        .join(F.broadcast(types), F.col("__type_id") == F.col("__type_key"), "left")
        .select(
            "notification_id", "user_id", "incident_id", "message_text", "notification_type", "created_at",
            "is_read", "incident_description", "type_name",
        )
        .orderBy(F.asc("user_id"), F.desc_nulls_first("created_at"), F.desc("notification_id"))
    )


def users_by_role(users: DataFrame, role: str | None = None, active_only: bool = True) -> DataFrame:
    """Users of a role (exact match), active ones only by default; never the credential."""
    kept = users
    if active_only:
        kept = kept.filter(F.col("is_active") == F.lit(True))
    if role is not None:
        kept = kept.filter(F.col("role") == F.lit(role))
    return kept.select("user_id", "name", "email", "phone", "role", "is_active", "created_at").orderBy("user_id")


def latest_history(history: DataFrame) -> DataFrame:
    """Per incident the latest history row: NULL change time first, then newest time, then id.

    Rows without an incident id form one group of their own.
    """
    order = F.struct(F.col("change_time").isNull(), F.col("change_time"), F.col("history_id"))
    row = F.struct("history_id", "old_status_id", "new_status_id", "changed_by", "change_time")
    return (
        history.groupBy("incident_id")
        .agg(F.max_by(row, order).alias("_h"))
        .select("incident_id", "_h.*")
    )


def current_assignment(assignments: DataFrame) -> DataFrame:
    """Enforce one active assignment per incident: the newest by (time, id) wins.

    The newest id per incident is a partial aggregate. It is joined back on incident and id
    together, so the rows of an incident with very many assignments stay spread.
    """
    rows = assignments.filter(F.col("incident_id").isNotNull())
    newest = rows.groupBy("incident_id").agg(
        F.max_by("assignment_id", _recency("assigned_time", "assignment_id")).alias("assignment_id")
    )
    return rows.join(newest.withColumn("__newest", F.lit(True)), ["incident_id", "assignment_id"], "left").select(
        "assignment_id", "incident_id", "assigned_to", "assigned_time",
        F.col("is_active").alias("was_active"),
        F.coalesce("__newest", F.lit(False)).alias("is_active"),
    )


def check_active_assignments(assignments: DataFrame) -> DataFrame:
    """Incidents with two or more active assignments, and the newest of them."""
    return (
        assignments.filter((F.col("is_active") == F.lit(True)) & F.col("incident_id").isNotNull())
        .groupBy("incident_id")
        .agg(
            F.count(F.lit(1)).alias("active_count"),
            F.max_by("assignment_id", _recency("assigned_time", "assignment_id")).alias("newest_active_id"),
        )
        .filter(F.col("active_count") >= 2)
    )


def dimension_listings(incident_types: DataFrame, locations: DataFrame) -> DataFrame:
    """Types (by name, then id) with default severity name, then locations (by id) with building."""
    types = with_severity_name(incident_types, "default_severity_level", "extra").select(
        F.lit("type").alias("kind"), F.col("type_id").alias("id"), F.col("type_name").alias("name"), "extra",
        F.lit(0).alias("_k"), F.col("type_name").alias("_name"),
    )
    places = locations.select(
        F.lit("location").alias("kind"), F.col("location_id").alias("id"), F.col("location_name").alias("name"),
        F.col("building").alias("extra"), F.lit(1).alias("_k"), F.lit(None).cast("string").alias("_name"),
    )
    return (
        types.unionByName(places)
        .orderBy("_k", F.asc_nulls_last("_name"), "id")
        .drop("_k", "_name")
    )
