"""Forum changes: reaction toggles, new threads with their first post, new posts; post views.

Reaction toggle rule per (post, user), in arrival order: no reaction -> set; same reaction ->
remove; the other one -> replace. Before a run of equal reactions the state is never that
reaction, so the final state is the last reaction when the run of equal reactions ending the
sequence has odd length, and nothing when it is even. The run length comes from
:func:`caseflow.operators.sequence.trailing_run`, which never gathers a hot pair in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.numbering import append_ids
from caseflow.operators.sequence import trailing_run
from caseflow.plans.commands import accepted, post_commands, react_commands, thread_commands

ARRIVAL = ["received_at", "request_id"]


def net_reactions(events: DataFrame) -> DataFrame:
    """Final reaction per (post_id, user_id) from toggle events (post_id, user_id, reaction_type,
    received_at, request_id); pairs whose reactions cancelled out are absent."""
    runs = trailing_run(events, ["post_id", "user_id"], ARRIVAL, "reaction_type", carry=["received_at"])
    return runs.filter(F.col("run_length") % 2 == 1).select(
        "post_id", "user_id", "reaction_type", F.col("received_at").alias("decided_at")
    )


def apply_reactions(raw: DataFrame, posts: DataFrame) -> DataFrame:
    """Net like/dislike per post and user after the toggle requests of the log."""
    return net_reactions(accepted(react_commands(raw, posts)))


def reaction_counts(reactions: DataFrame) -> DataFrame:
    """post_id, likes_count, dislikes_count from a reactions table."""
    return reactions.groupBy("post_id").agg(
        F.count_if(F.col("reaction_type") == "like").alias("likes_count"),
        F.count_if(F.col("reaction_type") == "dislike").alias("dislikes_count"),
    )


def post_reaction_counts(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Likes and dislikes of every stored post (0 when none)."""
    zero = F.lit(0).cast("long")
    return posts.select("post_id").join(reaction_counts(reactions), "post_id", "left").select(
        "post_id",
        F.coalesce("likes_count", zero).alias("likes_count"),
        F.coalesce("dislikes_count", zero).alias("dislikes_count"),
    )


def thread_posts(
    posts: DataFrame, users: DataFrame, reactions: DataFrame, viewer_id: int | None = None
) -> DataFrame:
    """Posts of all threads with author, reaction counts and the viewer's own reaction."""
    zero = F.lit(0).cast("long")
    authors = users.select(
        F.col("user_id").alias("__author"), F.col("name").alias("author_name"), F.col("role").alias("author_role")
    )
    out = (
        posts.join(authors, F.col("user_id") == F.col("__author"), "left")
        .join(reaction_counts(reactions), "post_id", "left")
    )
    if viewer_id is None:
        out = out.withColumn("user_reaction", F.lit(None).cast("string"))
    else:
        mine = reactions.filter(F.col("user_id") == F.lit(viewer_id)).select(
            "post_id", F.col("reaction_type").alias("user_reaction")
        )
        out = out.join(mine, "post_id", "left")
    return out.select(
        "post_id", "thread_id", "user_id", "post_text", "is_anonymous", "created_at", "author_name", "author_role",
        F.coalesce("likes_count", zero).alias("likes_count"),
        F.coalesce("dislikes_count", zero).alias("dislikes_count"),
        "user_reaction",
    ).orderBy(F.asc_nulls_last("thread_id"), F.asc_nulls_last("created_at"), F.asc("post_id"))


def create_threads(
    raw: DataFrame, users: DataFrame, incidents: DataFrame, threads: DataFrame
) -> DataFrame:
    """New threads with ids after the stored maximum, in arrival order, with their first post text."""
    cmds = accepted(thread_commands(raw, incidents, users))
    numbered = append_ids(cmds, threads, "thread_id", ARRIVAL, "thread_id")
    return numbered.select(
        "thread_id", "request_id", "user_id", "title", "is_anonymous", "incident_id",
        F.col("received_at").alias("created_at"), "first_post_text",
    )


def first_posts(new_threads: DataFrame, posts: DataFrame) -> DataFrame:
    """The first post of each new thread, ids after the stored maximum in thread order."""
    numbered = append_ids(new_threads, posts, "post_id", ["created_at", "request_id"], "post_id")
    return numbered.select(
        "post_id", "thread_id", "user_id", F.col("first_post_text").alias("post_text"), "is_anonymous", "created_at"
    )


def append_posts(raw: DataFrame, threads: DataFrame, users: DataFrame, posts: DataFrame) -> DataFrame:
    """New posts on stored threads, ids after the stored maximum in arrival order."""
    cmds = accepted(post_commands(raw, threads, users))
    numbered = append_ids(cmds, posts, "post_id", ARRIVAL, "post_id")
    return numbered.select(
        "post_id", "request_id", "thread_id", "user_id", "post_text", "is_anonymous",
        F.col("received_at").alias("created_at"),
    )
