"""Typed commands from the request log, one extractor per route.

Each extractor returns every distinct request of its route with typed fields and a ``reason``
column: NULL when the command is accepted, else the first rule it breaks. ``accepted`` and
``rejected`` split that frame. Existence checks against stored tables are joins to the key
column only, so the scans read one column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions import body as J
from caseflow.schema import ROLES
from caseflow.sources.requests import requests_of

ARRIVAL = ("received_at", "request_id")
SINCE = "__since"


def _doc() -> Column:
    return F.col("doc")


def accepted(commands: DataFrame) -> DataFrame:
    return commands.filter(F.col("reason").isNull()).drop("reason")


def rejected(commands: DataFrame) -> DataFrame:
    return commands.filter(F.col("reason").isNotNull()).select("request_id", "received_at", "reason")


def _flag_known(df: DataFrame, keys: DataFrame, key_col: str, on: str | Column, flag: str) -> DataFrame:
    """Add a boolean ``flag``: whether the value of ``on`` is an id in ``keys``, a table with that primary key.

    The plain key column is joined, so that Spark can split the rows of a hot key. If ``keys`` has
    the column SINCE, the arrival of the request that made a row, the row is known to later requests only.
    """
    since = F.col(SINCE) if SINCE in keys.columns else F.lit(None)
    known = keys.select(F.col(key_col).alias(f"__{flag}_key"), since.alias(f"__{flag}_since"))
    probe = on if isinstance(on, Column) else F.col(on)
    found = F.col(f"__{flag}_key").isNotNull()
    if SINCE in keys.columns:
        found &= F.col(f"__{flag}_since").isNull() | (F.col(f"__{flag}_since") < F.struct(*ARRIVAL))
    out = df.join(known, probe == F.col(f"__{flag}_key"), "left").withColumn(flag, found)
    return out.drop(f"__{flag}_key", f"__{flag}_since")


def _reason(*rules: tuple[Column, str]) -> Column:
    """First failing rule: each rule is (condition that fails the command, reason)."""
    expr = None
    for failed, name in rules:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def _optional_user(df: DataFrame, users: DataFrame, field: str, out: str) -> DataFrame:
    """Typed optional user reference: ``out`` id and ``__{out}_ok`` (absent/null, or a users id)."""
    df = df.withColumn(out, J.integer(_doc(), field)).withColumn(f"__{out}_absent", J.is_absent(_doc(), field))
    df = _flag_known(df, users, "user_id", out, f"__{out}_known")
    return df.withColumn(f"__{out}_ok", F.col(f"__{out}_absent") | F.col(f"__{out}_known"))


def _bad_json() -> Column:
    return ~F.col("body_ok")


def _base(raw: DataFrame, route: str) -> DataFrame:
    return requests_of(raw, [route])


def status_commands(raw: DataFrame, incidents: DataFrame) -> DataFrame:
    """Status changes: known incident and a status id 1..5 (JSON integer or digit string)."""
    df = _base(raw, "status").withColumn("incident_id", F.col("path_id"))
    df = _flag_known(df, incidents, "incident_id", "incident_id", "__known")
    df = df.withColumn("new_status_id", J.integer(_doc(), "new_status_id")).withColumn(
        "changed_by", J.integer(_doc(), "changed_by")
    )
    reason = _reason(
        (_bad_json(), "bad_json"),
        (~F.col("__known"), "unknown_incident"),
        (~F.coalesce(F.col("new_status_id").between(1, 5), F.lit(False)), "bad_status"),
    )
    return df.withColumn("reason", reason).select(
        "request_id", "received_at", "actor_id", "incident_id", "new_status_id", "changed_by", "reason"
    )


def assign_commands(raw: DataFrame, incidents: DataFrame, users: DataFrame) -> DataFrame:
    """Assignments: known incident and an assignee that is a users id; the actor is the assigner."""
    df = _base(raw, "assign").withColumn("incident_id", F.col("path_id"))
    df = _flag_known(df, incidents, "incident_id", "incident_id", "__known")
    df = df.withColumn("assigned_to", J.integer(_doc(), "assigned_to"))
    df = _flag_known(df, users, "user_id", "assigned_to", "__assignee")
    reason = _reason(
        (_bad_json(), "bad_json"),
        (~F.col("__known"), "unknown_incident"),
        (~F.col("__assignee"), "unknown_assignee"),
    )
    return df.withColumn("reason", reason).select(
        "request_id", "received_at", "actor_id", "incident_id", "assigned_to", "reason"
    )


def resolve_commands(raw: DataFrame, incidents: DataFrame) -> DataFrame:
    """Resolution calls on known incidents; the resolver id is kept when it is an integer."""
    df = _base(raw, "resolve").withColumn("incident_id", F.col("path_id"))
    df = _flag_known(df, incidents, "incident_id", "incident_id", "__known")
    df = df.withColumn("resolver_id", J.integer(_doc(), "resolver_id"))
    reason = _reason((_bad_json(), "bad_json"), (~F.col("__known"), "unknown_incident"))
    return df.withColumn("reason", reason).select(
        "request_id", "received_at", "actor_id", "incident_id", "resolver_id", "reason"
    )


def react_commands(raw: DataFrame, posts: DataFrame) -> DataFrame:
    """Reaction toggles: known post, integer user id, reaction exactly 'like' or 'dislike'."""
    df = _base(raw, "react").withColumn("post_id", F.col("path_id"))
    df = _flag_known(df, posts, "post_id", "post_id", "__known")
    df = df.withColumn("user_id", J.integer(_doc(), "user_id")).withColumn(
        "reaction_type", J.text(_doc(), "reaction_type")
    )
    reason = _reason(
        (_bad_json(), "bad_json"),
        (~F.col("__known"), "unknown_post"),
        (F.col("user_id").isNull(), "bad_user"),
        (~F.coalesce(F.col("reaction_type").isin("like", "dislike"), F.lit(False)), "bad_reaction"),
    )
    return df.withColumn("reason", reason).select(
        "request_id", "received_at", "post_id", "user_id", "reaction_type", "reason"
    )


def comment_commands(raw: DataFrame, incidents: DataFrame, users: DataFrame) -> DataFrame:
    """New comments: known incident, optional known author, text a JSON string; flags truthy."""
    df = _base(raw, "comment").withColumn("incident_id", F.col("path_id"))
    df = _flag_known(df, incidents, "incident_id", "incident_id", "__known")
    df = _optional_user(df, users, "user_id", "user_id")
    df = df.withColumn("comment_text", J.text(_doc(), "comment_text"))
    reason = _reason(
        (_bad_json(), "bad_json"),
        (~F.col("__known"), "unknown_incident"),
        (~F.col("__user_id_ok"), "unknown_user"),
        (F.col("comment_text").isNull(), "missing_text"),
    )
    return df.withColumn("reason", reason).select(
        "request_id", "received_at", "incident_id", "user_id", "comment_text",
        J.is_given(_doc(), "is_internal").alias("is_internal"),
        J.is_given(_doc(), "is_admin_comment").alias("is_admin_comment"),
        "reason",
    )


def photo_commands(raw: DataFrame, incidents: DataFrame, users: DataFrame) -> DataFrame:
    """Photo uploads: known incident, optional known uploader, non-empty file path."""
    df = _base(raw, "photo").withColumn("incident_id", F.col("path_id"))
    df = _flag_known(df, incidents, "incident_id", "incident_id", "__known")
    df = _optional_user(df, users, "uploaded_by", "uploaded_by")
    df = df.withColumn("file_path", J.text(_doc(), "file_path"))
    reason = _reason(
        (_bad_json(), "bad_json"),
        (~F.col("__known"), "unknown_incident"),
        (~F.col("__uploaded_by_ok"), "unknown_user"),
        (F.coalesce(F.col("file_path") == "", F.lit(True)), "missing_file_path"),
    )
    return df.withColumn("reason", reason).select(
        "request_id", "received_at", "incident_id", "uploaded_by", "file_path", "reason"
    )


def thread_commands(raw: DataFrame, incidents: DataFrame, users: DataFrame) -> DataFrame:
    """New threads: optional known author, title of 1..255 characters, optional known incident."""
    df = _base(raw, "thread")
    df = _optional_user(df, users, "user_id", "user_id")
    linked = J.is_given(_doc(), "incident_id")
    df = df.withColumn("__linked", linked).withColumn(
        "incident_id", F.when(F.col("__linked"), J.integer(_doc(), "incident_id"))
    )
    df = _flag_known(df, incidents, "incident_id", "incident_id", "__known")
    df = df.withColumn("title", J.text(_doc(), "title"))
    content = J.as_text(_doc(), "content")
    reason = _reason(
        (_bad_json(), "bad_json"),
        (~F.col("__user_id_ok"), "unknown_user"),
        (F.coalesce((F.col("title") == "") | (F.char_length("title") > 255), F.lit(True)), "bad_title"),
        (F.col("__linked") & ~F.col("__known"), "unknown_incident"),
    )
    return df.withColumn("reason", reason).select(
        "request_id", "received_at", "user_id", "title",
        J.is_given(_doc(), "is_anonymous").alias("is_anonymous"),
        "incident_id",
        F.coalesce(content, F.lit("")).alias("first_post_text"),
        "reason",
    )


def post_commands(raw: DataFrame, threads: DataFrame, users: DataFrame) -> DataFrame:
    """New posts: stored thread, optional known author, content a JSON string."""
    df = _base(raw, "post").withColumn("thread_id", F.col("path_id"))
    df = _flag_known(df, threads, "thread_id", "thread_id", "__known")
    df = _optional_user(df, users, "user_id", "user_id")
    df = df.withColumn("post_text", J.text(_doc(), "content"))
    reason = _reason(
        (_bad_json(), "bad_json"),
        (~F.col("__known"), "unknown_thread"),
        (~F.col("__user_id_ok"), "unknown_user"),
        (F.col("post_text").isNull(), "missing_content"),
    )
    return df.withColumn("reason", reason).select(
        "request_id", "received_at", "thread_id", "user_id", "post_text",
        J.is_given(_doc(), "is_anonymous").alias("is_anonymous"),
        "reason",
    )


def patch_commands(raw: DataFrame, incidents: DataFrame) -> DataFrame:
    """Incident patches with the fields they set; unknown incidents get reason 'not_found'."""
    df = _base(raw, "patch_incident").withColumn("incident_id", F.col("path_id"))
    df = _flag_known(df, incidents, "incident_id", "incident_id", "__known")
    desc = J.text(_doc(), "description")
    public_present = ~J.is_absent(_doc(), "is_public")
    severity_given = J.is_given(_doc(), "severity_id")
    severity = J.integer(_doc(), "severity_id")
    df = df.select(
        "*",
        F.coalesce(desc != "", F.lit(False)).alias("sets_description"),
        desc.alias("description"),
        public_present.alias("sets_is_public"),
        J.boolean(_doc(), "is_public").alias("is_public"),
        severity_given.alias("sets_severity"),
        severity.alias("severity_id"),
    )
    reason = _reason(
        (_bad_json(), "bad_json"),
        (F.col("sets_is_public") & F.col("is_public").isNull(), "bad_is_public"),
        (F.col("sets_severity") & ~F.coalesce(F.col("severity_id").between(1, 4), F.lit(False)), "bad_severity"),
        (~F.col("__known"), "not_found"),
    )
    return df.withColumn("reason", reason).select(
        "request_id", "received_at", "incident_id", "sets_description", "description", "sets_is_public",
        "is_public", "sets_severity", "severity_id", "reason",
    )


def user_commands(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Admin user updates (activation flag, role) on known users; invalid values rejected."""
    df = requests_of(raw, ["user_status", "user_role"]).withColumn("user_id", F.col("path_id"))
    df = _flag_known(df, users, "user_id", "user_id", "__known")
    is_status = F.col("route") == "user_status"
    active_absent = J.is_absent(_doc(), "is_active")
    active = J.boolean(_doc(), "is_active")
    role = J.text(_doc(), "role")
    df = df.select("*", active_absent.alias("__active_absent"), active.alias("is_active"), role.alias("role"))
    reason = _reason(
        (_bad_json(), "bad_json"),
        (~F.col("__known"), "not_found"),
        (is_status & ~F.col("__active_absent") & F.col("is_active").isNull(), "bad_is_active"),
        (~is_status & ~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)), "bad_role"),
    )
    return df.withColumn("reason", reason).select(
        "request_id", "received_at", "route", "user_id",
        F.when(is_status, F.col("is_active")).alias("is_active"),
        F.when(~is_status, F.col("role")).alias("role"),
        "reason",
    )
