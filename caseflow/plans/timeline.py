"""Incidents over time: backlog by status, waits for a first response, broken histories, surges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators.codes import with_status_name
from caseflow.operators.percentiles import percentiles
from caseflow.operators.running import running
from caseflow.plans.notifications import derive_notifications
from caseflow.schema import STATUSES
from caseflow.sources.storage import stored

REPORTED = 1
SURGE_DAYS, SURGE_FACTOR, SURGE_LEAST = 28, 3, 3


def status_backlog_daily(incidents: DataFrame, history: DataFrame) -> DataFrame:
    """(day, status_id, status_name, incidents): how many incidents stood in each status as a day ended.

    An incident enters on its report day and moves on days with history rows. Each move is one
    event less for the old status and one more for the new; running sums over the days give the
    backlog, so incidents are never multiplied by days. Days are those with a report or a change.
    """
    known = incidents.where("reported_time is not null").select("incident_id", F.to_date("reported_time").alias("reported"))
    changes = history.where("change_time is not null").where(F.col("new_status_id").between(1, len(STATUSES)))
    changes = stored(changes.join(known, "incident_id").select("incident_id", "reported", "new_status_id", "change_time", "history_id"))
    # A change from before the report counts from the report day on.
    moves = changes.select("incident_id", F.greatest(F.to_date("change_time"), "reported").alias("day"), "new_status_id", "change_time", "history_id")
    entries = known.select("incident_id", F.col("reported").alias("day"), F.lit(REPORTED).cast("long"), F.lit(None).cast("timestamp"), F.lit(None).cast("long"))
    states = moves.union(entries).groupBy("incident_id", "day").agg(F.max_by("new_status_id", F.struct("change_time", "history_id")).alias("status_id"))
    # One row for each day of an incident: the window stays within the calendar.
    before = F.lag("status_id").over(Window.partitionBy("incident_id").orderBy("day"))
    both = F.array(F.struct("status_id", F.lit(1).alias("n")), F.struct(F.col("before").alias("status_id"), F.lit(-1).alias("n")))
    events = states.withColumn("before", before).select("day", F.explode(both).alias("event"))
    net = events.where("event.status_id is not null").groupBy("day", "event.status_id").agg(F.sum("event.n").alias("n"))
    days = known.select(F.col("reported").alias("day")).union(changes.select(F.to_date("change_time"))).distinct()
    grid = days.select("day", F.explode(F.array(*(F.lit(i).cast("long") for i, _ in STATUSES))).alias("status_id"))
    so_far = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("status_id").orderBy("day"))
    counted = grid.join(net, ["day", "status_id"], "left").select("day", "status_id", so_far.alias("incidents"))
    return with_status_name(counted, "status_id", "status_name").select("day", "status_id", "status_name", "incidents")


def first_responses(incidents: DataFrame, history: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """(incident_id, responded_at): the earliest notification at or after the report, where there is one."""
    reported = incidents.where("reported_time is not null").select("incident_id", "reported_time")
    told = derive_notifications(history, comments, incidents, users).select("incident_id", "created_at")
    return told.join(reported, "incident_id").where("created_at >= reported_time").groupBy("incident_id").agg(F.min("created_at").alias("responded_at"))


def first_response_times(incidents: DataFrame, history: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """Per incident type and severity: incidents, unanswered ones, and median and 90th percentile of the wait in hours."""
    pair = ["type_id", "severity_id"]
    answered = first_responses(incidents, history, comments, users)
    waits = incidents.select("incident_id", *pair, "reported_time").join(answered, "incident_id", "left")
    waits = stored(waits.withColumn("wait", F.unix_micros("responded_at") - F.unix_micros("reported_time")))
    shares = percentiles(waits.where("wait is not null"), pair, "wait", "incident_id", {"median": 50, "p90": 90})
    counts = waits.groupBy(*pair).agg(F.count("*").alias("incidents"), F.count_if(F.col("wait").isNull()).alias("unanswered"))
    same = F.lit(True)
    for name in pair:
        same &= counts[name].eqNullSafe(shares[name])
    hours = [(F.col(name) / 3.6e9).alias(f"{name}_hours") for name in ("median", "p90")]
    return counts.join(shares, same, "left").select(*(counts[name] for name in pair), "incidents", "unanswered", *hours)


def completed_history(incidents: DataFrame, history: DataFrame) -> DataFrame:
    """All history rows and the changes missing between them, each with its `position` in its incident's chain.

    Added rows have no history_id, and not_before and not_after as bounds of their time. A chain
    leads from Reported to the incident's current status. Rows of unknown incidents only get their
    position.
    """
    time, none = F.lit(None).cast("timestamp"), F.lit(None).cast("long")

    def chain(section: int, rows: DataFrame, old: Column, new: Column, at: Column, row_id: Column, author: Column) -> DataFrame:
        columns = {"old_status_id": old, "new_status_id": new, "at": at, "history_id": row_id, "changed_by": author}
        return rows.select("incident_id", F.lit(section).alias("section"), at.isNull().alias("undated"), *(value.alias(name) for name, value in columns.items()))

    rows = (
        chain(0, incidents, none, F.lit(REPORTED).cast("long"), F.col("reported_time"), none, none)
        .union(chain(1, history, *map(F.col, ("old_status_id", "new_status_id", "change_time", "history_id", "changed_by"))))
        .union(chain(2, incidents, F.col("current_status_id"), none, F.col("last_updated_time"), none, none))
        .withColumn("here", F.struct(F.col("new_status_id").alias("status"), "at"))
        .withColumn("opening", F.when(F.col("section") == 0, F.lit(True)))
    )
    order = ["section", "undated", "at", "history_id"]
    linked = running(rows, ["incident_id"], order, lasts={"before": "here", "known": "opening"})
    missing = F.coalesce("known", F.lit(False)) & ~F.col("old_status_id").eqNullSafe(F.col("before.status"))
    linked = linked.withColumn("missing", missing).withColumn("places", F.col("missing").cast("int") + (F.col("section") == 1).cast("int"))
    placed = running(linked.drop("here", "opening", "known"), ["incident_id"], order, sums={"earlier": "places"})
    kept = placed.where("section = 1").select(
        "incident_id", (F.col("earlier") + F.col("places")).alias("position"), "history_id", "old_status_id", "new_status_id", "changed_by",
        F.col("at").alias("change_time"), time.alias("not_before"), time.alias("not_after"),
    )
    added = placed.where("missing").select(
        "incident_id", (F.col("earlier") + 1).alias("position"), none.alias("history_id"), F.col("before.status").alias("old_status_id"),
        F.col("old_status_id").alias("new_status_id"), none.alias("changed_by"), time.alias("change_time"),
        F.col("before.at").alias("not_before"), F.col("at").alias("not_after"),
    )
    return kept.union(added)


def report_surges(incidents: DataFrame) -> DataFrame:
    """(location_id, day, incidents, expected, surge): days with far more reports at a location than in the four weeks before.

    `expected` is the daily mean of those weeks. It is NULL, as is `surge`, until four weeks of any reports have passed.
    """
    used = incidents.where("location_id is not null and reported_time is not null")
    counts = stored(used.groupBy("location_id", F.to_date("reported_time").alias("day")).agg(F.count("*").alias("incidents")))
    start = counts.agg(F.min("day")).scalar()
    weeks = Window.partitionBy("location_id").orderBy(F.unix_date("day")).rangeBetween(-SURGE_DAYS, -1)
    earlier = F.coalesce(F.sum("incidents").over(weeks), F.lit(0))
    seen = F.date_diff("day", start) >= SURGE_DAYS
    surge = (F.col("incidents") >= SURGE_LEAST) & (F.col("incidents") * SURGE_DAYS >= SURGE_FACTOR * earlier)
    return counts.select("location_id", "day", "incidents", F.when(seen, earlier / SURGE_DAYS).alias("expected"), F.when(seen, surge).alias("surge"))
