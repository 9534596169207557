"""Streams that stop and go on, with the request log arriving in parts; published snapshots."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from caseflow import jobs
from caseflow.schema import SNAPSHOT_TABLES
from caseflow.session import configure

PARTS = 4


class GrowingSnapshot:
    """A copy of the smallest snapshot in which some tables arrive in parts."""

    def __init__(self, spark, source: str, folder, growing: dict[str, str], newest_first: bool):
        self.root, self.growing, self.newest_first = str(folder), growing, newest_first
        self.tables = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in growing}
        for name in {*SNAPSHOT_TABLES, "api_requests"} - growing.keys():
            os.symlink(f"{source}/{name}.parquet", folder / f"{name}.parquet")

    def land(self, *parts: int) -> None:
        for name, time in self.growing.items():
            bounds = self.tables[name].agg(F.percentile(F.unix_micros(time), F.array(*[F.lit(i / PARTS) for i in range(1, PARTS)])))
            part = sum((F.unix_micros(time) > bound).cast("int") for bound in bounds.first()[0])
            part = F.coalesce(PARTS - 1 - part if self.newest_first else part, F.lit(0))
            for number in parts:
                self.tables[name].filter(part == number).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}.parquet")


def rows(df, columns):
    return sorted(map(repr, df.select(columns).collect()))


@pytest.mark.parametrize(
    ("stream", "whole", "newest_first", "left_out"),
    [
        (jobs.stream_request_ingest, jobs.parse_api_requests, True, []),
        (jobs.stream_intake, jobs.ingest_incidents, True, ["incident_id"]),
        (jobs.stream_assignments, None, True, []),
        # What is late depends on the order of arrival, so these get their requests in order.
        (jobs.stream_status_transitions, jobs.status_transitions, False, []),
        (jobs.stream_reactions, jobs.apply_reactions, False, []),
    ],
)
def test_a_stream_goes_on_where_it_stopped(spark, data_dir, tmp_path, stream, whole, newest_first, left_out):
    configure(spark)
    source = f"{data_dir}/sf0.001"
    (tmp_path / "snapshot").mkdir()
    snapshot = GrowingSnapshot(spark, source, tmp_path / "snapshot", {"api_requests": "received_at"}, newest_first)
    run = str(tmp_path / "run")
    snapshot.land(0, 1)
    first = stream(spark, snapshot.root, run, 1).collect()
    snapshot.land(2, 3)
    result = stream(spark, snapshot.root, run, 1)
    if whole:
        expected = whole(spark, source)
    else:
        expected = jobs.apply_assignments(spark, source).filter("is_active").select("incident_id", "assigned_to", "assigned_time")
    columns = [c for c in result.columns if c not in left_out and c in expected.columns]
    assert rows(result, columns) == rows(expected, columns)
    assert first
    if stream is jobs.stream_intake:
        numbered = {r.request_id: r.incident_id for r in result.collect()}
        assert len(set(numbered.values())) == len(numbered)
        assert all(numbered[r.request_id] == r.incident_id for r in first)
        assert min(numbered.values()) > spark.read.parquet(f"{source}/incidents.parquet").agg(F.max("incident_id")).first()[0]


def test_notifications_follow_new_history_and_comments(spark, data_dir, tmp_path):
    configure(spark)
    source = f"{data_dir}/sf0.001"
    (tmp_path / "snapshot").mkdir()
    growing = {"status_history": "change_time", "incident_comments": "comment_time"}
    snapshot = GrowingSnapshot(spark, source, tmp_path / "snapshot", growing, True)
    snapshot.land(0, 1)
    jobs.stream_notifications(spark, snapshot.root, str(tmp_path / "run"))
    snapshot.land(2, 3)
    result = jobs.stream_notifications(spark, snapshot.root, str(tmp_path / "run"))
    expected = jobs.derive_notifications(spark, source)
    assert rows(result, expected.columns) == rows(expected, expected.columns)
