"""Rows that are easily lost or misread, on inputs made up for these tests."""

from __future__ import annotations

import datetime

from caseflow.plans.views import latest_history
from caseflow.session import configure
from caseflow.sources.requests import requests_of
from caseflow.streaming.common import stream_table

AT = datetime.datetime(2026, 7, 2)
LOG = "request_id long, received_at timestamp, method string, path string, actor_id long, body string"


def test_history_without_an_incident_is_a_group(spark):
    rows = [(1, None, 1, 2, 3, AT), (2, None, 2, 3, 3, AT), (3, 5, 1, 2, 3, AT)]
    schema = "history_id long, incident_id long, old_status_id long, new_status_id long, changed_by long, change_time timestamp"
    found = latest_history(spark.createDataFrame(rows, schema)).collect()
    assert {(row.incident_id, row.history_id) for row in found} == {(None, 2), (5, 3)}


def test_a_path_with_a_line_break_is_no_route(spark):
    rows = [(1, AT, "PUT", "/api/incidents/12", 1, "{}"), (2, AT, "PUT", "/api/incidents/12\n", 1, "{}")]
    found = {row.request_id: (row.route, row.path_id) for row in requests_of(spark.createDataFrame(rows, LOG)).collect()}
    assert found[1] == ("patch_incident", 12)
    assert found[2][0] != "patch_incident" and found[2][1] is None


def test_a_stream_reads_a_table_stored_in_part_files(spark, tmp_path):
    rows = [(i, AT, "PUT", f"/api/incidents/{i}", 1, "{}") for i in range(20)]
    spark.createDataFrame(rows, LOG).repartition(4).write.parquet(f"{tmp_path}/api_requests.parquet")
    stream = stream_table(spark, str(tmp_path), "api_requests", 1)
    query = stream.writeStream.format("memory").queryName("part_files").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("part_files").count() == 20


def test_a_stream_keeps_requests_that_arrive_in_any_order(spark, tmp_path):
    configure(spark)
    for day in range(9, 0, -1):
        rows = [(10 * day + i, AT + datetime.timedelta(days=10 * day), "PUT", f"/api/incidents/{i}", 1, "{}") for i in range(5)]
        spark.createDataFrame(rows + rows[:1], LOG).coalesce(1).write.mode("append").parquet(f"{tmp_path}/api_requests.parquet")
    stream = requests_of(stream_table(spark, str(tmp_path), "api_requests", 1)).select("request_id")
    query = stream.writeStream.format("memory").queryName("any_order").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(row.request_id for row in spark.table("any_order").collect()) == sorted(10 * day + i for day in range(1, 10) for i in range(5))
