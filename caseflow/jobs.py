"""Runnable jobs: each takes a session and the folder of a table snapshot and returns a DataFrame.

These are the entry points a scheduler calls; each one scans the tables it needs with their
declared schema and hands them to the plan that does the work.

Jobs that change data write what follows from the requests to `out_dir`, by default a new folder
under the shared one: new versions of tables under the tables' names, appended rows as
`<table>_added`, refused requests as `rejects` or `not_found`. They return the main result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.plans import accounts, analytics, batch, cases, commands, forum, intake, integrity, loading, notifications, registration, status, timeline, updates, views
from caseflow.schema import STATUS_ASSIGNED, STATUS_RESOLVED
from caseflow.session import configure
from caseflow.sources import requests as request_log
from caseflow.sources import snapshot
from caseflow.sources.storage import Landing, leaves_only_outputs, shared_folder, stored
from caseflow.sources.tables import Tables
from caseflow.streaming import common as streams
from caseflow.streaming import requests as request_streams
from caseflow.streaming import state as state_streams


def _tables(spark: SparkSession, root: str) -> Tables:
    configure(spark)
    return Tables(spark, root)


def _write_all(out: Landing, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        out.write(name, df)


# Dashboard analytics -------------------------------------------------------------------------


def overall_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.overall_stats(_tables(spark, root).incidents)


def location_hotspots(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.location_hotspots(t.locations, t.incidents)


def stats_by_type(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.stats_by_type(t.incident_types, t.incidents)


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_trend(_tables(spark, root).incidents)


def type_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.type_share(_tables(spark, root).incidents)


def severity_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.severity_distribution(_tables(spark, root).incidents)


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.status_distribution(_tables(spark, root).incidents)


def resolution_times(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.resolution_times(t.incidents, t.incident_types)


def top_reporters(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.top_reporters(t.users, t.incidents)


def top_assignees(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.top_assignees(t.users, t.incident_assignments)


def incidents_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return analytics.incidents_by_weekday(_tables(spark, root).incidents)


def incidents_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return analytics.incidents_by_hour(_tables(spark, root).incidents)


def attachment_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.attachment_stats(t.incident_types, t.incidents, t.incident_media)


def threads_per_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.threads_per_day(_tables(spark, root).forum_threads)


def posts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.posts_per_day(_tables(spark, root).forum_posts)


def public_ratio(spark: SparkSession, root: str) -> DataFrame:
    return analytics.public_ratio(_tables(spark, root).incidents)


def thread_list(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.thread_list(t.forum_threads, t.forum_posts, t.users)


def forum_activity_by_incident(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.forum_activity_by_incident(t.forum_threads, t.forum_posts, t.incidents)


def legacy_credential_audit(spark: SparkSession, root: str) -> DataFrame:
    return analytics.legacy_credential_audit(_tables(spark, root).users)


def email_domain_check(spark: SparkSession, root: str) -> DataFrame:
    return analytics.email_domain_check(_tables(spark, root).users)


@leaves_only_outputs
def build_incident_analytics(spark: SparkSession, root: str, out_dir: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Publish the analytics table as the newest version in `out_dir`; earlier versions stay readable."""
    t, folder = _tables(spark, root), out_dir or f"{shared_folder(spark)}/incident_analytics"
    built = analytics.build_incident_analytics(t.incident_types, t.incidents, as_of)
    return spark.read.parquet(f"{snapshot.write_snapshot(spark, {'incident_analytics': built}, folder)}/incident_analytics.parquet")


def status_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return timeline.status_backlog_daily(t.incidents, t.status_history)


def first_response_times(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return timeline.first_response_times(t.incidents, t.status_history, t.incident_comments, t.users)


def report_surges(spark: SparkSession, root: str) -> DataFrame:
    return timeline.report_surges(_tables(spark, root).incidents)


def group_repeat_reports(spark: SparkSession, root: str, minutes: int = 60, metres: float = 200.0) -> DataFrame:
    t = _tables(spark, root)
    return cases.group_repeat_reports(t.incidents, t.locations, minutes, metres)


# Read views ----------------------------------------------------------------------------------


def search_incidents(spark: SparkSession, root: str, **filters: str | None) -> DataFrame:
    t = _tables(spark, root)
    return views.search_incidents(
        t.incidents, t.incident_types, t.locations, t.users, t.incident_assignments, **filters
    )


def incident_detail(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return views.incident_detail(
        t.incidents, t.incident_types, t.locations, t.users, t.incident_assignments, t.incident_media
    )


def status_history_view(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return views.status_history_view(t.status_history, t.users)


def comments_public(spark: SparkSession, root: str, include_internal: bool = False) -> DataFrame:
    t = _tables(spark, root)
    return views.comments_public(t.incident_comments, t.users, include_internal)


def assignments_view(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return views.assignments_view(t.incident_assignments, t.users)


def photos_view(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return views.photos_view(t.incident_media, t.users)


def notifications_unread(spark: SparkSession, root: str, unread_only: bool = True) -> DataFrame:
    t = _tables(spark, root)
    return views.notifications_view(t.notifications, t.incidents, t.incident_types, unread_only)


def users_by_role(spark: SparkSession, root: str, role: str | None = None, active_only: bool = True) -> DataFrame:
    return views.users_by_role(_tables(spark, root).users, role, active_only)


def latest_history(spark: SparkSession, root: str) -> DataFrame:
    return views.latest_history(_tables(spark, root).status_history)


def current_assignment(spark: SparkSession, root: str) -> DataFrame:
    return views.current_assignment(_tables(spark, root).incident_assignments)


def check_active_assignments(spark: SparkSession, root: str) -> DataFrame:
    return views.check_active_assignments(_tables(spark, root).incident_assignments)


def dimension_listings(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return views.dimension_listings(t.incident_types, t.locations)


@leaves_only_outputs
def export_case_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Case files as a table, and as one JSON document per line under `case_files_json`."""
    t, out = _tables(spark, root), Landing(spark, "export_case_files", out_dir)
    files = out.write("case_files", cases.case_files(t))
    files.write.option("ignoreNullFields", "false").json(f"{out.folder}/case_files_json")
    return files


# Request log ---------------------------------------------------------------------------------


@leaves_only_outputs
def parse_api_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "parse_api_requests", out_dir)
    checked = stored(request_log.checked_requests(t.api_requests))
    out.write("quarantine", request_log.refused_requests(checked))
    return out.write("requests", request_log.ranked_requests(checked), "route")


@leaves_only_outputs
def quarantine_bad_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "quarantine_bad_requests", out_dir)
    return out.write("quarantine", request_log.quarantine_bad_requests(t.api_requests))


def audit_request_permissions(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    registered = stored(registration.ingest_users(registration.judged_registrations(t.api_requests, t.users), t.users))
    return accounts.access_violations(t.api_requests, t.users, registered)


# Status, assignments, resolutions ------------------------------------------------------------


@leaves_only_outputs
def status_transitions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "status_transitions", out_dir)
    raw = request_log.stored_routes(t.api_requests, ["status"])
    out.write("rejects", commands.rejected(commands.status_commands(raw, t.incidents)))
    return out.write("status_history_added", status.status_transitions(raw, t.incidents, t.status_history))


@leaves_only_outputs
def incidents_after_status(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "incidents_after_status", out_dir)
    states = out.write("states", status.incidents_after_status(t.api_requests, t.incidents))
    out.write("incidents", status.replace_incident_states(t.incidents, states))
    return states


@leaves_only_outputs
def apply_assignments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "apply_assignments", out_dir)
    raw = request_log.stored_routes(t.api_requests, ["assign"])
    out.write("rejects", commands.rejected(commands.assign_commands(raw, t.incidents, t.users)))
    added = out.write("assignments_added", status.apply_assignments(raw, t.incidents, t.users, t.incident_assignments))
    out.write("incident_assignments", status.rewrite_assignments(t.incident_assignments, added))
    states = added.groupBy("incident_id").agg(F.max("assigned_time").alias("last_updated_time"))
    states = states.withColumn("current_status_id", F.lit(STATUS_ASSIGNED).cast("long"))
    out.write("incidents", status.replace_incident_states(t.incidents, states))
    return added


def assignment_history(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return status.assignment_history(t.api_requests, t.incidents, t.users)


@leaves_only_outputs
def apply_resolutions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "apply_resolutions", out_dir)
    raw = request_log.stored_routes(t.api_requests, ["resolve"])
    resolved = out.write("resolutions", status.apply_resolutions(raw, t.incidents, t.incident_assignments))
    states = resolved.select(
        "incident_id", F.lit(STATUS_RESOLVED).cast("long").alias("current_status_id"), F.col("resolved_time").alias("last_updated_time")
    )
    out.write("incidents", status.replace_incident_states(t.incidents, states))
    out.write("incident_assignments", updates.set_flag(t.incident_assignments, "incident_id", resolved, "is_active", False))
    out.write("status_history_added", status.append_history(status.resolution_history(raw, t.incidents), t.status_history))
    out.write("comments_added", status.resolution_comments(raw, t.incidents, t.incident_comments))
    return resolved


def resolution_comments(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return status.resolution_comments(t.api_requests, t.incidents, t.incident_comments)


@leaves_only_outputs
def status_and_assignment_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "status_and_assignment_log", out_dir)
    steps = stored(status.status_steps(status.log_commands(t.api_requests, t.incidents, t.users), t.incidents))
    out.write("incidents", status.replace_incident_states(t.incidents, status.final_states(steps)))
    log = out.write("changes", status.logged_changes(steps))
    out.write("status_history_added", status.append_history(log, t.status_history))
    return log


# Notifications -------------------------------------------------------------------------------


def derive_notifications(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return notifications.derive_notifications(t.status_history, t.incident_comments, t.incidents, t.users)


@leaves_only_outputs
def batch_notifications(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "batch_notifications", out_dir)
    raw = request_log.stored_routes(t.api_requests, ["status", "assign", "resolve", "comment"])
    log = status.status_and_assignment_log(raw, t.incidents, t.users)
    written = commands.accepted(commands.comment_commands(raw, t.incidents, t.users))
    closing = commands.accepted(commands.resolve_commands(raw, t.incidents)).withColumnRenamed("resolver_id", "user_id")
    columns = ["request_id", "incident_id", "user_id", F.col("received_at").alias("comment_time")]
    comments = written.select(columns).unionByName(closing.select(columns))
    derived = out.write(
        "derived",
        notifications.status_update_notifications(log, t.incidents, "request_id").unionByName(
            notifications.staff_comment_notifications(comments, t.incidents, t.users, "request_id")
        ),
    )
    out.write("notifications_added", notifications.append_notifications(derived, t.notifications))
    return derived


# Forum ---------------------------------------------------------------------------------------


@leaves_only_outputs
def apply_reactions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "apply_reactions", out_dir)
    return out.write("reactions", forum.apply_reactions(t.api_requests, t.forum_posts))


def post_reaction_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return forum.post_reaction_counts(t.forum_posts, forum.apply_reactions(t.api_requests, t.forum_posts))


def thread_posts(spark: SparkSession, root: str, viewer_id: int | None = None) -> DataFrame:
    t = _tables(spark, root)
    reactions = forum.apply_reactions(t.api_requests, t.forum_posts)
    return forum.thread_posts(t.forum_posts, t.users, reactions, viewer_id)


@leaves_only_outputs
def create_threads(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "create_threads", out_dir)
    raw = request_log.stored_routes(t.api_requests, ["thread"])
    out.write("rejects", commands.rejected(commands.thread_commands(raw, t.incidents, t.users)))
    added = out.write("threads_added", forum.create_threads(raw, t.users, t.incidents, t.forum_threads))
    out.write("posts_added", forum.first_posts(added, t.forum_posts))
    return added


@leaves_only_outputs
def append_posts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "append_posts", out_dir)
    raw = request_log.stored_routes(t.api_requests, ["post"])
    out.write("rejects", commands.rejected(commands.post_commands(raw, t.forum_threads, t.users)))
    return out.write("posts_added", forum.append_posts(raw, t.forum_threads, t.users, t.forum_posts))


# Appends and updates -------------------------------------------------------------------------


@leaves_only_outputs
def append_comments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "append_comments", out_dir)
    raw = request_log.stored_routes(t.api_requests, ["comment"])
    out.write("rejects", commands.rejected(commands.comment_commands(raw, t.incidents, t.users)))
    added = out.write("comments_added", updates.append_comments(raw, t.incidents, t.users, t.incident_comments))
    derived = notifications.staff_comment_notifications(added, t.incidents, t.users)
    out.write("notifications_added", notifications.append_notifications(derived, t.notifications))
    return added


@leaves_only_outputs
def append_photos(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "append_photos", out_dir)
    raw = request_log.stored_routes(t.api_requests, ["photo"])
    out.write("rejects", commands.rejected(commands.photo_commands(raw, t.incidents, t.users)))
    return out.write("media_added", updates.append_photos(raw, t.incidents, t.users, t.incident_media))


@leaves_only_outputs
def patch_incidents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "patch_incidents", out_dir)
    raw = request_log.stored_routes(t.api_requests, ["patch_incident"])
    refused = stored(commands.rejected(commands.patch_commands(raw, t.incidents)))
    out.write("not_found", refused.filter("reason = 'not_found'"))
    out.write("rejects", refused.filter("reason <> 'not_found'"))
    patches = out.write("patches", updates.patch_incidents(raw, t.incidents))
    out.write("incidents", updates.patched(t.incidents, "incident_id", patches, patches.columns[1:]))
    return patches


@leaves_only_outputs
def patch_users(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "patch_users", out_dir)
    raw = request_log.stored_routes(t.api_requests, ["user_status", "user_role"])
    refused = stored(commands.rejected(commands.user_commands(raw, t.users)))
    out.write("not_found", refused.filter("reason = 'not_found'"))
    out.write("rejects", refused.filter("reason <> 'not_found'"))
    patches = out.write("patches", updates.patch_users(raw, t.users))
    out.write("users", updates.patched(t.users, "user_id", patches, patches.columns[1:]))
    return patches


@leaves_only_outputs
def mark_read(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "mark_read", out_dir)
    raw = request_log.stored_routes(t.api_requests, ["read"])
    out.write("not_found", updates.read_not_found(raw, t.notifications))
    read = out.write("read", updates.mark_read(raw, t.notifications))
    out.write("notifications", updates.set_flag(t.notifications, "notification_id", read, "is_read", True))
    return read


@leaves_only_outputs
def deactivate_assignments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "deactivate_assignments", out_dir)
    raw = request_log.stored_routes(t.api_requests, ["deactivate"])
    out.write("not_found", updates.deactivations_not_found(raw, t.incident_assignments))
    ended = out.write("deactivated", updates.deactivate_assignments(raw, t.incident_assignments))
    out.write("incident_assignments", updates.set_flag(t.incident_assignments, "assignment_id", ended, "is_active", False))
    return ended


# Intake and registration ---------------------------------------------------------------------


@leaves_only_outputs
def ingest_incidents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "ingest_incidents", out_dir)
    checked = stored(intake.intake_checked(t.api_requests, t.incident_types, t.locations, t.users))
    out.write("rejects", commands.rejected(checked))
    numbered = intake.numbered_incidents(checked, t.incidents)
    out.write("media_added", intake.intake_media(numbered, t.incident_media))
    return out.write("incidents_added", intake.incident_rows(numbered))


def ingest_incidents_rejects(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return intake.ingest_incidents_rejects(t.api_requests, t.incident_types, t.locations, t.users)


def ingest_incident_media(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return intake.ingest_incident_media(
        t.api_requests, t.incidents, t.incident_types, t.locations, t.users, t.incident_media
    )


@leaves_only_outputs
def ingest_users(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t, out = _tables(spark, root), Landing(spark, "ingest_users", out_dir)
    judged = registration.judged_registrations(t.api_requests, t.users)
    out.write("rejects", registration.refused_registrations(judged))
    added = out.write("registrations", registration.ingest_users(judged, t.users))
    out.write("users_added", registration.user_rows(added, t.users.columns))
    return added


def ingest_users_rejects(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return registration.refused_registrations(registration.judged_registrations(t.api_requests, t.users))


def append_ignore_users(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return registration.append_ignore_users(t.api_requests, t.users)


# Integrity and delete propagation ------------------------------------------------------------


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_domain_all(_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_unique_all(_tables(spark, root))


def check_fk(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_fk_all(_tables(spark, root))


@leaves_only_outputs
def cascade_delete_users(spark: SparkSession, root: str, out_dir: str | None = None, user_ids: list[int] | None = None) -> DataFrame:
    """Rows removed or detached by deleting users, by default the deactivated accounts.

    New tables are written only if no other row still refers to a deleted user.
    """
    t, out = _tables(spark, root), Landing(spark, "cascade_delete_users", out_dir)
    keys = t.users.select("user_id").filter(F.col("user_id").isin(user_ids)) if user_ids is not None else integrity.inactive_users(t)
    changes, affected = integrity.stored_cascade(integrity.cascade_users(t, keys))
    if out.write("blockers", integrity.blockers(t, affected)).isEmpty():
        _write_all(out, integrity.apply_cascade(t, affected))
    return out.write("changes", changes)


def cascade_delete_blocked(spark: SparkSession, root: str) -> DataFrame:
    """Rows that block deleting deactivated accounts."""
    t = _tables(spark, root)
    return integrity.cascade_delete_blocked(t, integrity.inactive_users(t))


@leaves_only_outputs
def cascade_delete_incidents(spark: SparkSession, root: str, out_dir: str | None = None, incident_ids: list[int] | None = None) -> DataFrame:
    """Rows removed or detached by deleting incidents, by default the rejected ones."""
    t, out = _tables(spark, root), Landing(spark, "cascade_delete_incidents", out_dir)
    keys = t.incidents.select("incident_id").filter(F.col("incident_id").isin(incident_ids)) if incident_ids is not None else integrity.rejected_incidents(t)
    changes, affected = integrity.stored_cascade(integrity.cascade_incidents(t, keys))
    _write_all(out, integrity.apply_cascade(t, affected))
    return out.write("changes", changes)


@leaves_only_outputs
def cascade_delete_threads(spark: SparkSession, root: str, out_dir: str | None = None, thread_ids: list[int] | None = None) -> DataFrame:
    """Rows removed by deleting forum threads, by default those about rejected incidents."""
    t, out = _tables(spark, root), Landing(spark, "cascade_delete_threads", out_dir)
    keys = t.forum_threads.select("thread_id").filter(F.col("thread_id").isin(thread_ids)) if thread_ids is not None else integrity.threads_of_rejected_incidents(t)
    changes, affected = integrity.stored_cascade(integrity.cascade_threads(t, keys))
    _write_all(out, integrity.apply_cascade(t, affected))
    return out.write("changes", changes)


@leaves_only_outputs
def load_valid_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write `loaded/`, a snapshot without the rows that declared rules refuse, and these under `refused/`."""
    t, out = _tables(spark, root), Landing(spark, "load_valid_snapshot", out_dir)
    refused = out.write("reasons", loading.refused_rows(t))
    for name, (kept, others) in loading.split_tables(t, refused).items():
        out.write(f"loaded/{name}.parquet", kept)
        out.write(f"refused/{name}.parquet", others)
    return refused


@leaves_only_outputs
def merge_duplicate_users(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the tables with each person under one account, and return what was merged."""
    t, out = _tables(spark, root), Landing(spark, "merge_duplicate_users", out_dir)
    merged = stored(accounts.same_person(t.users))
    for name, df in accounts.moved_tables(t, merged).items():
        out.write(f"{name}.parquet", df)
    return out.write("merged", accounts.merged_users(t, merged))


@leaves_only_outputs
def repair_status_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the completed history and return the changes that were missing."""
    t, out = _tables(spark, root), Landing(spark, "repair_status_history", out_dir)
    completed = out.write("completed_history", timeline.completed_history(t.incidents, t.status_history))
    added = completed.where("history_id is null")
    return added.select("incident_id", "position", "old_status_id", "new_status_id", "not_before", "not_after")


# Snapshot sources and sinks ------------------------------------------------------------------


def describe_tables(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return snapshot.describe_tables(spark, root)


@leaves_only_outputs
def reload_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    configure(spark)
    return snapshot.reload_snapshot(spark, root, out_dir or f"{shared_folder(spark)}/reloaded")


# Streaming jobs: each runs its stream over everything available, then returns the final table.
# Given the `run_dir` of an earlier run, a job reads only what has come since and returns the result
# over both. `files_per_batch` bounds a micro-batch.


def stream_request_ingest(spark: SparkSession, root: str, run_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    configure(spark)
    run = streams.run_folder(spark, "request_ingest", run_dir)
    source = streams.stream_table(spark, root, "api_requests", files_per_batch)
    streams.run_to_end(request_streams.parsed_stream(source), request_streams.ingest_sink(f"{run}/out"), f"{run}/checkpoint")
    return request_streams.ranked_requests(spark.read.parquet(f"{run}/out/requests"))


def stream_status_transitions(spark: SparkSession, root: str, run_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    t = _tables(spark, root)
    run = streams.run_folder(spark, "status_transitions", run_dir)
    source = streams.stream_table(spark, root, "api_requests", files_per_batch)
    streams.run_to_end(
        state_streams.status_stream(source, t.incidents), state_streams.status_sink(f"{run}/out", t.incidents), f"{run}/checkpoint"
    )
    return spark.read.parquet(f"{run}/out/transitions").drop(streams.BATCH)


def stream_reactions(spark: SparkSession, root: str, run_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    t = _tables(spark, root)
    run = streams.run_folder(spark, "reactions", run_dir)
    source = streams.stream_table(spark, root, "api_requests", files_per_batch)
    streams.run_to_end(
        state_streams.reaction_stream(source, t.forum_posts), state_streams.reaction_sink(f"{run}/out"), f"{run}/checkpoint"
    )
    return state_streams.final_reactions(spark.read.parquet(f"{run}/out/runs"))


def stream_assignments(spark: SparkSession, root: str, run_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    t = _tables(spark, root)
    run = streams.run_folder(spark, "assignments", run_dir)
    source = streams.stream_table(spark, root, "api_requests", files_per_batch)
    streams.run_to_end(
        state_streams.assignment_stream(source, t.incidents, t.users),
        state_streams.assignment_sink(f"{run}/out"), f"{run}/checkpoint", output_mode="update",
    )
    return state_streams.final_assignments(spark.read.parquet(f"{run}/out/current"))


def stream_notifications(spark: SparkSession, root: str, run_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    t = _tables(spark, root)
    run = streams.run_folder(spark, "notifications", run_dir)
    history = streams.stream_table(spark, root, "status_history", files_per_batch)
    comments = streams.stream_table(spark, root, "incident_comments", files_per_batch)
    streams.run_to_end(
        request_streams.notification_stream(history, comments, t.incidents, t.users),
        request_streams.notification_sink(f"{run}/out"), f"{run}/checkpoint",
    )
    return spark.read.parquet(f"{run}/out/notifications").drop(streams.BATCH)


def stream_daily_counts(spark: SparkSession, root: str, run_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    configure(spark)
    run = streams.run_folder(spark, "daily_counts", run_dir)
    source = streams.stream_table(spark, root, "api_requests", files_per_batch)
    streams.run_to_end(
        request_streams.daily_counts_stream(source), request_streams.counts_sink(f"{run}/out"), f"{run}/checkpoint",
        output_mode="update",
    )
    return request_streams.latest_counts(spark.read.parquet(f"{run}/out/daily_counts"))


def stream_intake(spark: SparkSession, root: str, run_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    t = _tables(spark, root)
    run = streams.run_folder(spark, "intake", run_dir)
    source = streams.stream_table(spark, root, "api_requests", files_per_batch)
    streams.run_to_end(
        request_streams.intake_stream(source, t.incident_types, t.locations, t.users),
        request_streams.intake_sink(f"{run}/out", t.incidents, t.incident_media), f"{run}/checkpoint",
    )
    return spark.read.parquet(f"{run}/out/incidents").drop(streams.BATCH)


@leaves_only_outputs
def apply_request_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply the whole request log to the snapshot and publish the new snapshot."""
    return batch.apply_request_batch(spark, _tables(spark, root), out_dir or f"{shared_folder(spark)}/nightly")
