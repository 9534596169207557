"""Nightly application of the whole request log to a snapshot, published as a new snapshot.

Rows that requests create get their ids first: users, then incidents, then threads. Together with
the stored rows they are what all other requests are checked against, each new row from its own
request on. So a request may name an incident, user or thread that an earlier request of the same
log created. Ids of rows appended to one table by several jobs continue one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.numbering import append_ids
from caseflow.plans import forum, intake, notifications, registration, status, updates
from caseflow.plans.commands import SINCE, accepted, comment_commands, photo_commands, resolve_commands
from caseflow.sources.snapshot import table_figures, write_snapshot
from caseflow.sources.storage import stored
from caseflow.sources.tables import Tables

ARRIVAL = ["received_at", "request_id"]


def _with_new(stored_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored and new rows of a table; new ones carry the arrival of their request."""
    return stored(stored_rows.unionByName(new_rows.select(*stored_rows.columns, F.struct(*ARRIVAL).alias(SINCE)), allowMissingColumns=True))


def request_batch_tables(t: Tables) -> dict[str, DataFrame]:
    """New versions of every snapshot table after applying the request log."""
    # Each request once, stored, as all the steps below read the log.
    raw = stored(t.api_requests.dropDuplicates(["request_id"]))

    # New rows that other requests may name.
    registered = registration.ingest_users(registration.judged_registrations(raw, t.users), t.users)
    new_users = registration.user_rows(registered, [*t.users.columns, "request_id"]).withColumn("received_at", F.col("created_at"))
    known_users = _with_new(t.users, new_users)
    checked = intake.intake_checked(raw, t.incident_types, t.locations, known_users)
    new_incidents = stored(intake.numbered_incidents(checked, t.incidents))
    known_incidents = _with_new(t.incidents, intake.incident_rows(new_incidents).withColumn("received_at", F.col("reported_time")))
    new_threads = stored(forum.create_threads(raw, known_users, known_incidents, t.forum_threads))
    known_threads = _with_new(t.forum_threads, new_threads.withColumn("received_at", F.col("created_at")))

    # Incidents: status log (status, assignment, resolution commands), then patches.
    steps = stored(status.status_steps(status.log_commands(raw, known_incidents, known_users), known_incidents))
    states = status.final_states(steps)
    incidents = status.replace_incident_states(known_incidents, states)
    patches = updates.patch_incidents(raw, known_incidents).join(
        states.select("incident_id", F.col("last_updated_time").alias("__status_time")), "incident_id", "left"
    ).withColumn("last_updated_time", F.greatest("last_updated_time", "__status_time"))
    incidents = updates.patched(incidents, "incident_id", patches, ["description", "is_public", "severity_id", "last_updated_time"])

    # History: the changes of the interleaved log, ids after the stored maximum.
    changes = steps.filter("changed").select(
        "request_id", "incident_id", "old_status_id", "new_status_id", "changed_by", F.col("received_at").alias("change_time")
    )
    new_history = status.append_history(changes, t.status_history)
    history = t.status_history.unionByName(new_history.drop("request_id"))

    # Assignments: new ones (newest active), older ones of touched incidents inactive. A resolution
    # or deactivation ends only what was assigned before it.
    new_assignments = status.apply_assignments(raw, known_incidents, known_users, t.incident_assignments)
    last = F.max(F.struct(*ARRIVAL))
    resolved = accepted(resolve_commands(raw, known_incidents)).groupBy("incident_id").agg(last.alias("__resolved"))
    named = updates.deactivation_requests(raw).groupBy("incident_id", "assignment_id").agg(last.alias("__named"))
    made = new_assignments.select("assignment_id", F.struct(F.col("assigned_time").alias("received_at"), "request_id").alias("__made"))
    ended = F.greatest("__resolved", "__named")
    assignments = (
        status.rewrite_assignments(t.incident_assignments, new_assignments)
        .join(made, "assignment_id", "left").join(resolved, "incident_id", "left").join(named, ["incident_id", "assignment_id"], "left")
        .withColumn("is_active", F.when(F.coalesce(ended > F.col("__made"), ended.isNotNull()), F.lit(False)).otherwise(F.col("is_active")))
        .select(t.incident_assignments.columns)
    )

    # Comments: new comments, then resolution comments, numbered one after the other.
    new_comments = append_ids(
        accepted(comment_commands(raw, known_incidents, known_users)), t.incident_comments, "comment_id", ARRIVAL, "comment_id"
    ).select(
        "comment_id", "request_id", "incident_id", "user_id", "comment_text", "is_internal", "is_admin_comment",
        F.col("received_at").alias("comment_time"),
    )
    closing = status.resolution_comments(raw, known_incidents, t.incident_comments.select("comment_id").unionByName(new_comments.select("comment_id")))
    comment_rows = new_comments.unionByName(closing)
    comments = t.incident_comments.unionByName(comment_rows.drop("request_id"))

    # Media: intake files, then photo uploads.
    intake_files = intake.intake_media(new_incidents, t.incident_media)
    photos = append_ids(
        accepted(photo_commands(raw, known_incidents, known_users)),
        t.incident_media.select("media_id").unionByName(intake_files.select("media_id")), "media_id", ARRIVAL, "media_id",
    ).select(
        "media_id", F.lit("photo").alias("media_kind"), "incident_id", "uploaded_by",
        F.col("received_at").alias("uploaded_time"), "file_path",
    )
    media = t.incident_media.unionByName(intake_files.drop("request_id")).unionByName(photos)

    # Notifications: what the new history and comments imply; a read request marks what was there when it came.
    derived = notifications.status_update_notifications(changes, known_incidents, "request_id").unionByName(
        notifications.staff_comment_notifications(comment_rows, known_incidents, known_users, "request_id")
    )
    read = updates.read_requests_of(raw).groupBy("notification_id").agg(F.max("received_at").alias("__read"))
    notes = t.notifications.withColumn("__stored", F.lit(True)).unionByName(
        notifications.append_notifications(derived, t.notifications).withColumn("__stored", F.lit(False))
    )
    seen = F.col("__read").isNotNull() & (F.col("__stored") | (F.col("__read") > F.col("created_at")))
    notes = notes.join(read, "notification_id", "left").withColumn("is_read", F.when(seen, F.lit(True)).otherwise(F.col("is_read")))

    # Users: admin updates, also of new users.
    users = updates.patched(known_users, "user_id", updates.patch_users(raw, known_users), ["role", "is_active"])

    # Forum: first posts of new threads, then posts on any known thread.
    first = forum.first_posts(new_threads, t.forum_posts)
    later = forum.append_posts(raw, known_threads, known_users, t.forum_posts.select("post_id").unionByName(first.select("post_id")))
    posts = t.forum_posts.unionByName(first).unionByName(later.select(*t.forum_posts.columns))

    tables = {
        "users": users, "incidents": incidents, "status_history": history, "incident_assignments": assignments,
        "incident_comments": comments, "incident_media": media, "notifications": notes, "forum_threads": known_threads, "forum_posts": posts,
    }
    whole = {name: df.select(t[name].columns) for name, df in tables.items()}
    return {"incident_types": t.incident_types, "locations": t.locations, **whole}


def apply_request_batch(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Publish the new snapshot in ``out_dir`` and return (table_name, row_count, min_id, max_id)."""
    tables = request_batch_tables(t)
    return table_figures(spark, write_snapshot(spark, tables, out_dir), list(tables))
