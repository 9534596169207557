"""Load exported tables as a database with declared constraints would: refuse rows, and all that hang on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.quality import check_domain, check_fk, union_all
from caseflow.plans.integrity import CODES, DOMAIN_RULES, PARENTS, all_references, parent_keys
from caseflow.schema import key_column
from caseflow.sources.storage import stored
from caseflow.sources.tables import Tables

# Tables that refer only to codes and to tables of earlier steps.
STEPS: tuple[tuple[str, ...], ...] = (
    ("incident_types", "locations", "users"),
    ("incidents", "forum_threads"),
    ("status_history", "incident_assignments", "incident_comments", "incident_media", "notifications", "forum_posts"),
)
REASONS = ("domain", "duplicate", "orphan")  # the first that applies counts


def refused_rows(t: Tables) -> DataFrame:
    """(table_name, row_id, reason) of the rows that a declared rule refuses.

    'domain': a column rule is broken. 'duplicate': a loaded user with a smaller id has the same
    e-mail. 'orphan': a reference names no loaded row, because the row never existed or is refused
    itself. Tables come after those they refer to, so refusals reach the end of each chain.
    """
    columns = ["table_name", "row_id", "reason"]
    loaded, refused = parent_keys(t, ()), []
    for tables in STEPS:
        ruled = [name for name in tables if name in DOMAIN_RULES]
        broken = [check_domain(t[name], name, key_column(name), DOMAIN_RULES[name]).withColumn("reason", F.lit("domain")).select(columns) for name in ruled]
        if "users" in tables:
            broken.append(_repeated_emails(t, broken[ruled.index("users")]))
        broken.append(check_fk(all_references(t, tables), loaded).withColumn("reason", F.lit("orphan")).select(columns))
        first = F.min(F.array_position(F.array(*map(F.lit, REASONS)), F.col("reason"))).cast("int")
        own = union_all(broken).groupBy("table_name", "row_id").agg(F.element_at(F.array(*map(F.lit, REASONS)), first).alias("reason"))
        refused.append(stored(own))
        gone = refused[-1].select(F.col("table_name").alias("parent"), F.col("row_id").alias("value"))
        parents = [name for name in tables if name in PARENTS]
        if parents:
            kept = parent_keys(t, parents).where(~F.col("parent").isin(*CODES.values())).join(gone, ["parent", "value"], "left_anti")
            loaded = loaded.unionByName(kept)
    return union_all(refused)


def _repeated_emails(t: Tables, broken: DataFrame) -> DataFrame:
    """Users, not yet refused, whose e-mail one with a smaller id has."""
    users = t.users.select("user_id", "email").join(broken.select(F.col("row_id").alias("user_id")), "user_id", "left_anti")
    firsts = users.groupBy("email").agg(F.min("user_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = users.join(firsts, "email").where("user_id > first")
    return repeated.select(F.lit("users").alias("table_name"), F.col("user_id").alias("row_id"), F.lit("duplicate").alias("reason"))


def split_tables(t: Tables, refused: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """For each table its loaded rows, unchanged, and its refused rows with their reason."""
    out = {}
    for name in (name for tables in STEPS for name in tables):
        own = refused.where(F.col("table_name") == name).select(F.col("row_id").alias(key_column(name)), "reason")
        out[name] = t[name].join(own, key_column(name), "left_anti").select(t[name].columns), t[name].join(own, key_column(name)).select(*t[name].columns, "reason")
    return out
