"""Streaming request ingest, per-route daily counts, streaming intake and notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.numbering import number_rows
from caseflow.plans.commands import rejected
from caseflow.plans.intake import incident_rows, intake_checked, intake_media, numbered_incidents
from caseflow.plans.notifications import staff_comment_notifications, status_update_notifications
from caseflow.sources.requests import ARRIVAL, UNKNOWN_ROUTE, classify, requests_of
from caseflow.sources.storage import stored, temporary_tables
from caseflow.streaming.common import batch_path, write_batch

PARSED_COLUMNS = ("request_id", "received_at", "route", "path_id", "path_id2", "actor_id", "body_ok")


def parsed_stream(requests: DataFrame) -> DataFrame:
    """Distinct parsed requests from a request stream, with the quarantine reason (or NULL)."""
    reqs = requests_of(requests)
    reason = F.when(F.col("route") == UNKNOWN_ROUTE, F.lit("unknown_route")).when(~F.col("body_ok"), F.lit("bad_json"))
    return reqs.select(*PARSED_COLUMNS, "method", "path", "body", reason.alias("reason"))


def ingest_sink(out_dir: str):
    """Write parsed requests (partitioned by route) and quarantined ones, per micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*PARSED_COLUMNS), out_dir, "requests", batch_id)
        write_batch(
            batch.filter(F.col("reason").isNotNull()).select(
                "request_id", "received_at", "method", "path", "body", "reason"
            ),
            out_dir, "quarantine", batch_id,
        )

    return handle


def ranked_requests(parsed: DataFrame) -> DataFrame:
    """The landed requests with their arrival rank over everything landed so far."""
    return number_rows(parsed.select(*PARSED_COLUMNS), list(ARRIVAL), name="arrival_rank")


def daily_counts_stream(requests: DataFrame, watermark: str = "1 day") -> DataFrame:
    """Distinct requests per route per UTC day; a day is final once the watermark passes it."""
    rows = classify(requests).withWatermark("received_at", watermark).dropDuplicatesWithinWatermark(["request_id"])
    return (
        rows.groupBy(F.window("received_at", "1 day").alias("day"), "route")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.to_date(F.col("day.start")).alias("day"), "route", "requests")
    )


def latest_counts(emitted: DataFrame) -> DataFrame:
    """Final count per (day, route): the value emitted by the newest batch that updated it."""
    return emitted.groupBy("day", "route").agg(F.max_by("requests", F.col("batch_id")).alias("requests"))


def counts_sink(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, "daily_counts", batch_id)

    return handle


def intake_stream(requests: DataFrame, incident_types: DataFrame, locations: DataFrame, users: DataFrame) -> DataFrame:
    """Checked intake requests from a request stream (``reason`` NULL when accepted)."""
    return intake_checked(requests, incident_types, locations, users)


def intake_sink(out_dir: str, incidents: DataFrame, media: DataFrame):
    """Number accepted requests after every id stored or given by earlier batches.

    Each batch leaves a record of the last ids given so far, so the next one reads a single row and
    no earlier output. A re-run of a batch after a restart starts from the same record and writes
    the same ids again (no renumbering, no gaps).
    """
    spark = incidents.sparkSession
    last = (F.max("incident_id").alias("incident_id"), F.max("media_id").alias("media_id"))
    known = [(incidents.agg(F.max("incident_id")).first()[0], media.agg(F.max("media_id")).first()[0])]

    def handle(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            checked = stored(batch)
            given = spark.createDataFrame(known, "incident_id long, media_id long")
            if batch_id:
                given = given.unionByName(spark.read.parquet(batch_path(out_dir, "last_ids", batch_id - 1)))
            numbered = stored(numbered_incidents(checked, given))
            files = stored(intake_media(numbered, given))
            rows = incident_rows(numbered)
            write_batch(rows.select("request_id", *(c for c in rows.columns if c != "request_id")), out_dir, "incidents", batch_id)
            write_batch(files, out_dir, "media", batch_id)
            write_batch(rejected(checked), out_dir, "rejects", batch_id)
            new = numbered.select("incident_id").unionByName(files.select("media_id"), allowMissingColumns=True)
            write_batch(given.unionByName(new).agg(*last), out_dir, "last_ids", batch_id)

    return handle


def notification_stream(history: DataFrame, comments: DataFrame, incidents: DataFrame, users: DataFrame) -> DataFrame:
    """Notifications from streams of new history and comment rows joined with stored tables."""
    return status_update_notifications(history, incidents).unionByName(
        staff_comment_notifications(comments, incidents, users)
    )


def notification_sink(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, "notifications", batch_id)

    return handle
