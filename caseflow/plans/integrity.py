"""Declared integrity rules of the snapshot and delete propagation along declared references."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.quality import Rule, check_domain, check_fk, check_unique, references, union_all
from caseflow.schema import MAX_LENGTHS, NOTIFICATION_TYPES, ROLES, key_column
from caseflow.sources.storage import stored
from caseflow.sources.tables import Tables

SEVERITY_IDS = (1, 2, 3, 4)
STATUS_IDS = (1, 2, 3, 4, 5)

# Column rules: table -> rules (enumerations, not-null, character lengths).
DOMAIN_RULES: dict[str, tuple[Rule, ...]] = {
    "users": (
        Rule("name", "not_null"), Rule("email", "not_null"), Rule("password_hash", "not_null"),
        Rule("role", "not_null"), Rule("role", "enum", values=ROLES),
        *[Rule(c, "max_length", limit=n) for c, n in MAX_LENGTHS["users"].items()],
    ),
    "incidents": (Rule("description", "not_null"),),
    "incident_comments": (Rule("comment_text", "not_null"),),
    "forum_posts": (Rule("post_text", "not_null"),),
    "notifications": (
        Rule("message_text", "not_null"), Rule("notification_type", "enum", values=NOTIFICATION_TYPES),
    ),
    "forum_threads": (Rule("title", "not_null"), Rule("title", "max_length", limit=MAX_LENGTHS["forum_threads"]["title"])),
    "locations": (Rule("location_name", "max_length", limit=MAX_LENGTHS["locations"]["location_name"]),),
}

# Unique columns checked: the e-mail of users and the first column of these tables.
UNIQUE_KEY_TABLES = (
    "users", "incidents", "status_history", "incident_assignments", "incident_comments", "incident_media",
    "notifications", "forum_threads", "forum_posts",
)

# Declared references: (child table, column, parent table or fixed codes).
REFERENCES: tuple[tuple[str, str, str | tuple[int, ...]], ...] = (
    ("incidents", "reported_by", "users"),
    ("incidents", "type_id", "incident_types"),
    ("incidents", "location_id", "locations"),
    ("incidents", "severity_id", SEVERITY_IDS),
    ("incidents", "current_status_id", STATUS_IDS),
    ("incident_types", "default_severity_level", SEVERITY_IDS),
    ("status_history", "incident_id", "incidents"),
    ("status_history", "old_status_id", STATUS_IDS),
    ("status_history", "new_status_id", STATUS_IDS),
    ("status_history", "changed_by", "users"),
    ("incident_assignments", "incident_id", "incidents"),
    ("incident_assignments", "assigned_to", "users"),
    ("incident_comments", "incident_id", "incidents"),
    ("incident_comments", "user_id", "users"),
    ("incident_media", "incident_id", "incidents"),
    ("incident_media", "uploaded_by", "users"),
    ("notifications", "user_id", "users"),
    ("notifications", "incident_id", "incidents"),
    ("forum_threads", "user_id", "users"),
    ("forum_posts", "thread_id", "forum_threads"),
    ("forum_posts", "user_id", "users"),
)

PARENTS = ("users", "incidents", "incident_types", "locations", "forum_threads")
CODES = {SEVERITY_IDS: "severity codes", STATUS_IDS: "status codes"}


def check_domain_all(t: Tables) -> DataFrame:
    """Every (table, row id, column, rule) broken in the snapshot."""
    return union_all([check_domain(t[name], name, key_column(name), rules) for name, rules in DOMAIN_RULES.items()])


def check_unique_all(t: Tables) -> DataFrame:
    """Values of unique columns held by more than one row."""
    frames = [check_unique(t.users, "users", "email")]
    frames += [check_unique(t[name], name, key_column(name)) for name in UNIQUE_KEY_TABLES]
    return union_all(frames)


def all_references(t: Tables, tables: Iterable[str]) -> DataFrame:
    """Every non-NULL reference of some tables, as (table_name, row_id, column_name, parent, value)."""
    by_table: dict[str, dict[str, str]] = {}
    for child, column, parent in REFERENCES:
        by_table.setdefault(child, {})[column] = parent if isinstance(parent, str) else CODES[parent]
    return union_all([references(t[name], name, key_column(name), by_table[name]) for name in tables if name in by_table])


def parent_keys(t: Tables, parents: Iterable[str] = PARENTS) -> DataFrame:
    """(parent, value): the ids of some parent tables, and the fixed codes."""
    codes = [(name, i) for ids, name in CODES.items() for i in ids]
    frames = [t[name].select(F.lit(name).alias("parent"), F.col(key_column(name)).alias("value")) for name in parents]
    return union_all([t.spark.createDataFrame(codes, "parent string, value long"), *frames])


def check_fk_all(t: Tables) -> DataFrame:
    """Non-NULL references to ids that do not exist."""
    return check_fk(all_references(t, dict.fromkeys(child for child, *_ in REFERENCES)), parent_keys(t))


# Delete propagation ---------------------------------------------------------------------------

# Children removed with their incident.
INCIDENT_CHILDREN = ("status_history", "incident_assignments", "incident_comments", "incident_media")
# References to users without a cascade rule: they block a user deletion.
USER_BLOCKERS: tuple[tuple[str, str], ...] = (
    ("status_history", "changed_by"),
    ("incident_assignments", "assigned_to"),
    ("incident_comments", "user_id"),
    ("incident_media", "uploaded_by"),
    ("forum_threads", "user_id"),
    ("forum_posts", "user_id"),
)


def _incident_cascade(t: Tables, incident_ids: DataFrame, user_ids: DataFrame | None) -> dict[str, DataFrame]:
    """Rows removed or detached when ``incident_ids`` (and optionally ``user_ids``) go away.

    Returns table -> frame of affected rows with an ``__action`` column.
    """
    out: dict[str, DataFrame] = {}
    doomed = incident_ids.select(F.col(incident_ids.columns[0]).alias("incident_id"))
    for child in INCIDENT_CHILDREN:
        out[child] = t[child].join(doomed, "incident_id", "left_semi").withColumn("__action", F.lit("deleted"))
    notes = t.notifications.join(doomed.withColumn("__by_incident", F.lit(True)), "incident_id", "left")
    by_user = F.lit(False)
    if user_ids is not None:
        notes = notes.join(
            user_ids.select(F.col(user_ids.columns[0]).alias("user_id")).withColumn("__by_user", F.lit(True)),
            "user_id", "left",
        )
        by_user = F.coalesce(F.col("__by_user"), F.lit(False))
    by_incident = F.coalesce(F.col("__by_incident"), F.lit(False))
    out["notifications"] = notes.filter(by_user | by_incident).withColumn(
        "__action", F.when(by_user, F.lit("deleted")).otherwise(F.lit("set_null"))
    )
    return out


def _change_list(affected: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        [
            df.select(F.lit(name).alias("table_name"), F.col(key_column(name)).alias("row_id"), F.col("__action").alias("action"))
            for name, df in affected.items()
        ]
    )


def cascade_users(t: Tables, user_keys: DataFrame) -> dict[str, DataFrame]:
    """Affected rows of every table when the users in ``user_keys`` are deleted."""
    users = t.users.join(user_keys.select(F.col(user_keys.columns[0]).alias("user_id")), "user_id", "left_semi")
    user_ids = users.select("user_id")
    incidents = t.incidents.join(user_ids.select(F.col("user_id").alias("reported_by")), "reported_by", "left_semi")
    affected = {
        "users": users.withColumn("__action", F.lit("deleted")),
        "incidents": incidents.withColumn("__action", F.lit("deleted")),
    }
    affected.update(_incident_cascade(t, incidents.select("incident_id"), user_ids))
    return affected


def cascade_delete_users(t: Tables, user_keys: DataFrame) -> DataFrame:
    """(table_name, row_id, action) for every row a user deletion removes or detaches."""
    return _change_list(cascade_users(t, user_keys))


def stored_cascade(affected: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The change list of a cascade, worked out once, and the same rows by table for the next steps."""
    changes = stored(_change_list(affected))
    by_table = {name: changes.where(F.col("table_name") == name) for name in affected}
    return changes, {name: df.select(F.col("row_id").alias(key_column(name)), F.col("action").alias("__action")) for name, df in by_table.items()}


def cascade_delete_blocked(t: Tables, user_keys: DataFrame) -> DataFrame:
    """Surviving rows that reference a deleted user through a column without cascade."""
    return blockers(t, cascade_users(t, user_keys))


def blockers(t: Tables, affected: dict[str, DataFrame]) -> DataFrame:
    """Rows outside a cascade that still refer to its users."""
    deleted_users = affected["users"].select(F.col("user_id").alias("__uid"))
    frames = []
    for table, column in USER_BLOCKERS:
        key = key_column(table)
        rows = t[table]
        if table in affected:
            rows = rows.join(affected[table].select(key), key, "left_anti")
        frames.append(
            rows.join(deleted_users, F.col(column) == F.col("__uid"), "left_semi").select(
                F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.lit(column).alias("column_name"),
                F.col(column).alias("user_id"),
            )
        )
    return union_all(frames)


def cascade_incidents(t: Tables, incident_keys: DataFrame) -> dict[str, DataFrame]:
    incidents = t.incidents.join(
        incident_keys.select(F.col(incident_keys.columns[0]).alias("incident_id")), "incident_id", "left_semi"
    )
    affected = {"incidents": incidents.withColumn("__action", F.lit("deleted"))}
    affected.update(_incident_cascade(t, incidents.select("incident_id"), None))
    return affected


def cascade_delete_incidents(t: Tables, incident_keys: DataFrame) -> DataFrame:
    """(table_name, row_id, action) for incidents deleted with their children; notifications detached."""
    return _change_list(cascade_incidents(t, incident_keys))


def cascade_threads(t: Tables, thread_keys: DataFrame) -> dict[str, DataFrame]:
    threads = t.forum_threads.join(
        thread_keys.select(F.col(thread_keys.columns[0]).alias("thread_id")), "thread_id", "left_semi"
    )
    posts = t.forum_posts.join(threads.select("thread_id"), "thread_id", "left_semi")
    return {
        "forum_threads": threads.withColumn("__action", F.lit("deleted")),
        "forum_posts": posts.withColumn("__action", F.lit("deleted")),
    }


def cascade_delete_threads(t: Tables, thread_keys: DataFrame) -> DataFrame:
    """(table_name, row_id, 'deleted') for threads and their posts."""
    return _change_list(cascade_threads(t, thread_keys))


def apply_cascade(t: Tables, affected: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """New versions of the affected tables: deleted rows dropped, detached references set NULL."""
    out: dict[str, DataFrame] = {}
    for name, rows in affected.items():
        key = key_column(name)
        deleted = rows.filter(F.col("__action") == "deleted").select(key)
        kept = t[name].join(deleted, key, "left_anti")
        nulled = rows.filter(F.col("__action") == "set_null").select(key).withColumn("__null", F.lit(True))
        if name == "notifications":
            kept = kept.join(nulled, key, "left").withColumn(
                "incident_id", F.when(F.col("__null"), F.lit(None).cast("long")).otherwise(F.col("incident_id"))
            ).drop("__null")
        out[name] = kept.select(*t[name].columns)
    return out


# Default deletion sets for the maintenance jobs: deactivated accounts, rejected incidents, and
# forum threads about rejected incidents.


def inactive_users(t: Tables) -> DataFrame:
    return t.users.filter(F.col("is_active") == F.lit(False)).select("user_id")


def rejected_incidents(t: Tables) -> DataFrame:
    return t.incidents.filter(F.col("current_status_id") == F.lit(5)).select("incident_id")


def threads_of_rejected_incidents(t: Tables) -> DataFrame:
    return t.forum_threads.join(
        rejected_incidents(t), "incident_id", "left_semi"
    ).select("thread_id")
