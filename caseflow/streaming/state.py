"""Keyed-state streaming jobs: status transitions per incident, reaction toggles per (post, user),
current assignee per incident.

The state of a key is its newest command, by (received_at, request_id). For each micro-batch the
stream gives the commands and, for each of their keys, what was newest before (`with_earlier`). A
command not newer than that is late: it goes to a side output and changes nothing. The others are
applied set-wise, as in the batch jobs. So the commands of a hot key stay spread over tasks; its
state sees one row for each slice of them. Keys are kept together in BLOCKS groups: a call of the
state function costs more than its work, and a micro-batch may touch millions of keys.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from caseflow.operators.sequence import trailing_run
from caseflow.plans.commands import ARRIVAL, accepted, assign_commands, react_commands, status_commands
from caseflow.plans.status import status_steps
from caseflow.sources.storage import stored, temporary_tables
from caseflow.streaming.common import BATCH, write_batch

# The state functions run in Python workers; ship them by value so executors need no installed
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEWEST = "at long, request_id long, value long"  # at: received_at in microseconds
BLOCKS = 4096  # groups into which keys are dealt by their hash


def _newest(rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return rows.sort_values(["at", "request_id"]).drop_duplicates(keys, keep="last")


def _newest_of_slices(keys: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    return lambda slices: (_newest(rows, keys) for rows in slices)


def _renew(keys: list[str]) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Keep the newest command of each key of a block, and give the ones kept before (NULLs if there was none).

    The state is a table of whole numbers as bytes, with a row for each key.
    """
    columns = [*keys, "at", "request_id", "value"]
    names = [*(f"key{i}" for i in range(len(keys))), "earlier_at", "earlier_request", "earlier_value"]

    def renew(_: tuple, slices: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = np.frombuffer(state.get[0], np.int64) if state.exists else np.zeros(0, np.int64)
        before = pd.DataFrame(kept.reshape(-1, len(columns)), columns=columns)
        fresh = before.iloc[:0]
        for rows in slices:
            fresh = _newest(pd.concat([fresh, rows[columns]]), keys)
        state.update((_newest(pd.concat([before, fresh]), keys).to_numpy(np.int64).tobytes(),))
        yield fresh[keys].astype("Int64").merge(before.astype("Int64"), "left", keys).set_axis(names, axis=1)

    return renew


def with_earlier(commands: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """A stream of commands, plus a row for each key and micro-batch with the newest command before it.

    Such a row has is_command false, the keys, and earlier_at, earlier_request and earlier_value,
    which are NULL for a new key. Keys and `value` are long and never NULL.
    """
    key_schema = ", ".join(f"{key} long" for key in keys)
    slim = commands.select(*keys, F.unix_micros("received_at").alias("at"), "request_id", value.cast("long").alias("value"))
    out = ", ".join(f"key{i} long" for i in range(len(keys)))
    earlier = (
        slim.mapInPandas(_newest_of_slices(list(keys)), f"{key_schema}, {NEWEST}")
        .withColumn("block", F.pmod(F.xxhash64(*keys), F.lit(BLOCKS)))
        .groupBy("block")
        .applyInPandasWithState(
            _renew(list(keys)), f"{out}, earlier_at long, earlier_request long, earlier_value long", "newest binary", "append", GroupStateTimeout.NoTimeout
        )
        .withColumnsRenamed({f"key{i}": key for i, key in enumerate(keys)})
    )
    return commands.withColumn("is_command", F.lit(True)).unionByName(earlier.withColumn("is_command", F.lit(False)), allowMissingColumns=True)


def _split(batch: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The new commands of a micro-batch, its late ones, and what was newest before for each key."""
    extra = ["earlier_at", "earlier_request", "earlier_value"]
    earlier = batch.where("not is_command").select(*keys, *extra)
    commands = batch.where("is_command").drop("is_command", *extra).join(earlier, list(keys), "left")
    late = F.coalesce(F.struct(F.unix_micros("received_at"), "request_id") <= F.struct("earlier_at", "earlier_request"), F.lit(False))
    late &= F.col("earlier_at").isNotNull()
    return commands.where(~late).drop(*extra), commands.where(late), earlier


def status_stream(requests: DataFrame, incidents: DataFrame) -> DataFrame:
    """Status commands from a stream of raw requests, with the status last set before them."""
    commands = accepted(status_commands(requests, incidents)).select("incident_id", *ARRIVAL, "new_status_id", "changed_by")
    return with_earlier(commands, ["incident_id"], F.col("new_status_id"))


def status_sink(out_dir: str, incidents: DataFrame):
    """Write the real changes of each micro-batch, and its late commands.

    An incident without earlier commands starts from its status in `incidents`.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            fresh, late, earlier = _split(stored(batch), ["incident_id"])
            status = F.when(F.col("earlier_at").isNull(), F.col("current_status_id")).otherwise(F.col("earlier_value"))
            before = earlier.join(incidents, "incident_id").select("incident_id", status.alias("current_status_id"))
            columns = ["request_id", "incident_id", "old_status_id", "new_status_id", "changed_by", F.col("received_at").alias("change_time")]
            write_batch(status_steps(fresh, before).where("changed").select(columns), out_dir, "transitions", batch_id)
            write_batch(late.withColumnRenamed("earlier_value", "old_status_id").select(columns), out_dir, "late", batch_id)

    return handle


def reaction_stream(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """Reaction toggles from a stream of raw requests, with the newest one before them."""
    events = accepted(react_commands(requests, posts)).select("post_id", "user_id", "reaction_type", *ARRIVAL)
    return with_earlier(events, ["post_id", "user_id"], F.lit(0))


def reaction_sink(out_dir: str):
    """Write how the toggles of each touched pair end in each micro-batch, and the late ones.

    `run_length` counts the equal toggles at the end; `only_run` says that there were no others.
    """
    pair = ["post_id", "user_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            fresh, late, _ = _split(stored(batch), pair)
            fresh = stored(fresh)
            ends = trailing_run(fresh, pair, ARRIVAL, "reaction_type", carry=["received_at"])
            runs = ends.join(fresh.groupBy(pair).agg(F.count("*").alias("n")), pair).select(
                *pair, "reaction_type", F.col("received_at").alias("decided_at"), "run_length", (F.col("run_length") == F.col("n")).alias("only_run")
            )
            write_batch(runs, out_dir, "runs", batch_id)
            write_batch(late.select(*pair, "reaction_type", F.col("received_at").alias("decided_at"), "request_id"), out_dir, "late", batch_id)

    return handle


def final_reactions(runs: DataFrame) -> DataFrame:
    """The reaction table from how each pair's toggles ended in each micro-batch.

    A run of equal toggles may span batches. It leaves its reaction if its length is odd. A pair has
    one row for each batch that touched it.
    """
    row = F.struct(BATCH, "reaction_type", "decided_at", "run_length", "only_run")

    def joined(done: Column, run: Column) -> Column:
        goes_on = run["only_run"] & (done["reaction_type"] == run["reaction_type"])
        length = run["run_length"] + F.when(goes_on, done["run_length"]).otherwise(0)
        return F.struct(run["reaction_type"].alias("reaction_type"), run["decided_at"].alias("decided_at"), length.alias("run_length"))

    start = F.struct(F.lit("").alias("reaction_type"), F.lit(None).cast("timestamp").alias("decided_at"), F.lit(0).cast("long").alias("run_length"))
    ends = runs.groupBy("post_id", "user_id").agg(F.aggregate(F.array_sort(F.collect_list(row)), start, joined).alias("end"))
    return ends.where("end.run_length % 2 = 1").select("post_id", "user_id", "end.reaction_type", "end.decided_at")


def assignment_stream(requests: DataFrame, incidents: DataFrame, users: DataFrame) -> DataFrame:
    """Running current assignee per incident: latest command by arrival key, whatever the order
    in which commands reach the stream (update mode emits changed incidents each batch)."""
    cmds = accepted(assign_commands(requests, incidents, users))
    return cmds.groupBy("incident_id").agg(
        F.max_by(F.struct("assigned_to", "received_at"), F.struct("received_at", "request_id")).alias("s")
    ).select("incident_id", F.col("s.assigned_to").alias("assigned_to"), F.col("s.received_at").alias("assigned_time"))


def assignment_sink(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, "current", batch_id)

    return handle


def final_assignments(current: DataFrame) -> DataFrame:
    """Newest emitted row per incident across batches."""
    return current.groupBy("incident_id").agg(
        F.max_by(F.struct("assigned_to", "assigned_time"), F.col("batch_id")).alias("s")
    ).select("incident_id", "s.assigned_to", "s.assigned_time")
