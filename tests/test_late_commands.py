"""Streams whose log arrives out of order: what is late changes nothing (requests made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from caseflow import jobs
from caseflow.schema import SCHEMAS
from caseflow.sources.storage import shared_folder
from caseflow.streaming.common import run_to_end
from caseflow.streaming.state import BLOCKS, with_earlier

T0 = dt.datetime(2026, 7, 1)


@pytest.fixture
def land(spark, tmp_path):
    incidents = [(1, 1, 1, 1, True, 1, 2, "d", T0, T0), (2, 1, 1, 1, True, 1, None, "d", T0, T0)]
    spark.createDataFrame(incidents, SCHEMAS["incidents"]).write.parquet(f"{tmp_path}/incidents.parquet")
    spark.createDataFrame([(5, 1, 1, "p", False, T0)], SCHEMAS["forum_posts"]).write.parquet(f"{tmp_path}/forum_posts.parquet")

    def write(path, *requests):
        rows = [(i, T0 + dt.timedelta(minutes=minute), "POST", path.format(key), 1, json.dumps(body)) for i, minute, key, body in requests]
        spark.createDataFrame(rows, SCHEMAS["api_requests"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/api_requests.parquet")
        return str(tmp_path)

    return write


def test_late_status_commands(spark, land, tmp_path):
    path = "/api/incidents/{}/status"
    first = (12, 10, 1, {"new_status_id": 4, "changed_by": 7})
    root = land(path, (11, 10, 1, {"new_status_id": 2}), first)
    run = f"{tmp_path}/run"
    jobs.stream_status_transitions(spark, root, run)
    # A copy of the newest command, an older one, two newer ones, and another incident.
    land(path, first, (10, 10, 1, {"new_status_id": 5}), (9, 11, 1, {"new_status_id": 4}), (13, 12, 1, {"new_status_id": 3}), (14, 0, 2, {"new_status_id": 1}))
    found = jobs.stream_status_transitions(spark, root, run).select("request_id", "old_status_id", "new_status_id", "changed_by").collect()
    assert sorted(map(tuple, found)) == [(12, 2, 4, 7), (13, 4, 3, None), (14, None, 1, None)]
    late = spark.read.parquet(f"{run}/out/late").select("request_id", "incident_id", "old_status_id", "new_status_id").collect()
    assert list(map(tuple, late)) == [(10, 1, 4, 5)]
    assert not [name for name in os.listdir(shared_folder(spark).removeprefix("file:")) if name.startswith("temporary-")]


def test_toggles_over_several_batches(spark, land, tmp_path):
    path, run = "/api/forum/posts/{}/react", f"{tmp_path}/run"

    def toggled(*toggles):
        root = land(path, *((i, i, 5, {"user_id": user, "reaction_type": kind}) for i, user, kind in toggles))
        found = jobs.stream_reactions(spark, root, run).select("user_id", "reaction_type", F.minute("decided_at")).collect()
        return sorted(map(tuple, found))

    assert toggled((1, 7, "like"), (2, 7, "dislike"), (3, 7, "like"), (4, 8, "like")) == [(7, "like", 3), (8, "like", 4)]
    assert toggled((5, 7, "like"), (6, 8, "dislike")) == [(8, "dislike", 6)]
    assert toggled((7, 7, "like"), (0, 8, "dislike")) == [(7, "like", 7), (8, "dislike", 6)]


def test_states_of_many_keys_are_kept_together(spark, tmp_path):
    """Each key gets its newest earlier command, though there are fewer states than keys."""
    keys, seen = 6000, {}

    def handle(batch, number):
        rows = batch.where("not is_command").select("incident_id", "earlier_at", "earlier_request", "earlier_value").collect()
        seen[number] = sorted(map(tuple, rows))

    for number, step in enumerate((1, 2)):
        rows = spark.range(0, keys, step).selectExpr(
            "id as incident_id", f"timestamp_micros(id + {number}) as received_at", f"9007199254740993 + id + {number} as request_id", "id % 5 as status"
        )
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        stream = spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/log")
        query = run_to_end(with_earlier(stream, ["incident_id"], F.col("status")), handle, f"{tmp_path}/checkpoint")
        assert 0 < max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) <= BLOCKS < keys
    assert seen[0] == [(i, None, None, None) for i in range(keys)]
    assert seen[1] == [(i, i, 9007199254740993 + i, i % 5) for i in range(0, keys, 2)]
