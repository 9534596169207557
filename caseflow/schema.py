"""Declared schemas of the stored tables and the fixed code values of the domain.

Every table is read with the schema declared here, never an inferred one, so a file whose
layout drifts is caught instead of silently producing different types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, S, B, TS = LongType(), StringType(), BooleanType(), TimestampType()
COORD = DecimalType(9, 6)

SCHEMAS: dict[str, StructType] = {
    "incident_types": _struct(
        ("type_id", L), ("type_name", S), ("default_severity_level", L), ("description", S)
    ),
    "locations": _struct(
        ("location_id", L), ("location_name", S), ("latitude", COORD), ("longitude", COORD),
        ("building", S), ("category", S),
    ),
    "users": _struct(
        ("user_id", L), ("name", S), ("phone", S), ("email", S), ("password_hash", S),
        ("role", S), ("created_at", TS), ("is_active", B),
    ),
    "incidents": _struct(
        ("incident_id", L), ("reported_by", L), ("type_id", L), ("location_id", L),
        ("is_public", B), ("severity_id", L), ("current_status_id", L), ("description", S),
        ("reported_time", TS), ("last_updated_time", TS),
    ),
    "status_history": _struct(
        ("history_id", L), ("incident_id", L), ("old_status_id", L), ("new_status_id", L),
        ("changed_by", L), ("change_time", TS),
    ),
    "incident_assignments": _struct(
        ("assignment_id", L), ("incident_id", L), ("assigned_to", L), ("assigned_time", TS),
        ("is_active", B),
    ),
    "incident_comments": _struct(
        ("comment_id", L), ("incident_id", L), ("user_id", L), ("comment_text", S),
        ("is_internal", B), ("is_admin_comment", B), ("comment_time", TS),
    ),
    "incident_media": _struct(
        ("media_id", L), ("media_kind", S), ("incident_id", L), ("uploaded_by", L),
        ("uploaded_time", TS), ("file_path", S),
    ),
    "notifications": _struct(
        ("notification_id", L), ("user_id", L), ("incident_id", L), ("message_text", S),
        ("notification_type", S), ("created_at", TS), ("is_read", B),
    ),
    "forum_threads": _struct(
        ("thread_id", L), ("user_id", L), ("title", S), ("created_at", TS),
        ("is_anonymous", B), ("incident_id", L),
    ),
    "forum_posts": _struct(
        ("post_id", L), ("thread_id", L), ("user_id", L), ("post_text", S),
        ("is_anonymous", B), ("created_at", TS),
    ),
    "api_requests": _struct(
        ("request_id", L), ("received_at", TS), ("method", S), ("path", S), ("actor_id", L),
        ("body", S),
    ),
}

# The eleven tables of the application snapshot (the request log is not part of it).
SNAPSHOT_TABLES: tuple[str, ...] = (
    "incident_types", "locations", "users", "incidents", "status_history",
    "incident_assignments", "incident_comments", "incident_media", "notifications",
    "forum_threads", "forum_posts",
)

# Severity codes: id, name; the priority score of a severity equals its id.
SEVERITIES: tuple[tuple[int, str], ...] = ((1, "Low"), (2, "Medium"), (3, "High"), (4, "Critical"))

# Status codes: id, name.
STATUSES: tuple[tuple[int, str], ...] = (
    (1, "Reported"), (2, "In Review"), (3, "Assigned"), (4, "Resolved"), (5, "Rejected"),
)
STATUS_REPORTED, STATUS_IN_REVIEW, STATUS_ASSIGNED, STATUS_RESOLVED, STATUS_REJECTED = 1, 2, 3, 4, 5

# Valid user roles, and the roles whose comments count as staff comments.
# Credential of accounts that must set a password first; no hash equals it.
LOCKED_CREDENTIAL = "!"
ROLES: tuple[str, ...] = ("User", "Admin", "Analyst", "Responder")
STAFF_ROLES: tuple[str, ...] = ("Admin", "Responder", "Analyst")

# Declared notification types.
NOTIFICATION_TYPES: tuple[str, ...] = ("Status Update", "New Comment", "Assignment")

# E-mail suffixes accepted at registration (case-sensitive "ends with").
ALLOWED_EMAIL_SUFFIXES: tuple[str, ...] = (
    "@campus.example.edu", "@ugrad.campus.example.edu", "@cs.campus.example.edu",
    "@patrol.example.org",
)

# Incident type ids reported as shares by the type share figure: medical, repair, lost/stolen,
# harassment.
TYPE_MEDICAL, TYPE_REPAIR, TYPE_LOST, TYPE_HARASSMENT = 4, 3, 1, 2

# Fixed texts the change layer writes.
STATUS_UPDATE_PREFIX = "Your incident status has been updated to "
STAFF_COMMENT_MESSAGE = "A staff member commented on your incident."
RESOLUTION_COMMENT_TEXT = "Incident marked as resolved via resolution procedure."

# Upload limits per intake request: photos, videos, audios.
MAX_PHOTOS, MAX_VIDEOS, MAX_AUDIOS = 5, 2, 2
UPLOAD_PREFIX = "/uploads/"

# Column length limits (characters) declared by the application database.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "users": {"name": 100, "phone": 20, "email": 100, "role": 20},
    "forum_threads": {"title": 255},
    "locations": {"location_name": 100},
}


def key_column(table: str) -> str:
    """First (identifying) column of a stored table."""
    return SCHEMAS[table].fields[0].name
