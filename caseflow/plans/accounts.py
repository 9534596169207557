"""Accounts of one person, and who was entitled to what."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions import body as J
from caseflow.operators.components import connected
from caseflow.operators.quality import union_all
from caseflow.operators.running import running
from caseflow.plans.integrity import REFERENCES
from caseflow.schema import ROLES
from caseflow.sources.requests import ARRIVAL, ROUTE_NAMES, requests_of
from caseflow.sources.storage import stored
from caseflow.sources.tables import Tables

USER_REFERENCES = {child: column for child, column, parent in REFERENCES if parent == "users"}
ENTITLED = {"user_status": ("Admin",), "user_role": ("Admin",), "assign": ("Admin", "Responder")}


def same_person(users: DataFrame) -> DataFrame:
    """(user_id, kept_user_id) of accounts that share an e-mail or phone with one of a smaller id, be it through others.

    Spaces around both don't matter, nor does the case of A-Z in an e-mail; empty values link nobody.
    """
    email = F.translate(F.trim("email"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    values = F.array(F.struct(F.lit("email").alias("kind"), email.alias("value")), F.struct(F.lit("phone").alias("kind"), F.trim("phone").alias("value")))
    rows = users.select("user_id", F.explode(values).alias("contact")).where("contact.value <> ''")
    # Each account is linked with the first one of its value, not with all.
    firsts = stored(rows.groupBy("contact").agg(F.min("user_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    links = rows.join(firsts, "contact").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    return connected(links).where("node <> label").select(F.col("node").alias("user_id"), F.col("label").alias("kept_user_id"))


def moved_tables(t: Tables, merged: DataFrame) -> dict[str, DataFrame]:
    """Users without the merged ones, and each table that refers to users with its references moved."""
    tables = {"users": t.users.join(merged.select("user_id"), "user_id", "left_anti").select(t.users.columns)}
    moved = merged.select(F.col("user_id").alias("__old"), F.col("kept_user_id").alias("__kept"))
    for name, column in USER_REFERENCES.items():
        rows = t[name].join(moved, F.col(column) == F.col("__old"), "left")
        tables[name] = rows.withColumn(column, F.coalesce("__kept", column)).select(t[name].columns)
    return tables


def merged_users(t: Tables, merged: DataFrame) -> DataFrame:
    """`merged` with moved_references: how many values named the merged account."""
    counts = [t[name].groupBy(F.col(column).alias("user_id")).agg(F.count("*").alias("n")) for name, column in USER_REFERENCES.items()]
    named = merged.select("user_id").join(union_all(counts), "user_id").groupBy("user_id").agg(F.sum("n").alias("n"))
    return merged.join(named, "user_id", "left").select("user_id", "kept_user_id", F.coalesce("n", F.lit(0)).cast("long").alias("moved_references"))


def _with_role(requests: DataFrame, roles: DataFrame) -> DataFrame:
    """Add the actor's latest role before each request; `roles` has user_id, role and arrival (NULL: from the start)."""
    probes = requests.select(F.col("actor_id").alias("user_id"), *ARRIVAL, F.lit(None).cast("string").alias("given"), F.lit(0).alias("gives"))
    known = roles.select("user_id", *ARRIVAL, F.col("role").alias("given"), F.lit(1).alias("gives"))
    # A request that changes its sender's own role is judged by the role before.
    found = running(probes.union(known), ["user_id"], [*ARRIVAL, "gives"], lasts={"role": "given"})
    return requests.join(found.where("gives = 0").select("request_id", "role"), "request_id", "left")


def access_violations(raw: DataFrame, users: DataFrame, registered: DataFrame) -> DataFrame:
    """Requests whose sender had no right to make them: (request_id, received_at, route, actor_id, role, reason).

    `registered` has the users that registrations of the log created. A role counts from the
    request that gave it, if its sender was entitled to give it. So whether a change of roles has
    effect depends on earlier ones. All are judged again by the last judgement until it stands;
    each round settles one more link of such a chain.
    """
    requests = stored(requests_of(raw, ROUTE_NAMES).select("request_id", "received_at", "route", "actor_id", "path_id", J.text(F.col("doc"), "role").alias("new_role"), "body_ok"))
    start = users.select("user_id", F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("long").alias("request_id"), "role")
    start = stored(start.union(registered.select("user_id", F.col("created_at"), "request_id", "role")))
    exists = start.select(F.col("user_id").alias("path_id"), F.col("received_at").alias("since"), F.col("request_id").alias("by"))
    earlier = F.col("since").isNull() | (F.struct("since", "by") < F.struct(*ARRIVAL))
    able = requests.where("route = 'user_role' and body_ok and actor_id is not null").where(F.col("new_role").isin(*ROLES))
    able = stored(able.join(exists, "path_id").where(earlier).select(*ARRIVAL, "actor_id", "path_id", "new_role"))
    valid = stored(able.select("request_id"))
    while True:
        changes = able.join(valid, "request_id", "left_semi").select(F.col("path_id").alias("user_id"), *ARRIVAL, F.col("new_role").alias("role"))
        roles = start.union(changes)
        judged = stored(_with_role(able, roles).where("role = 'Admin'").select("request_id"))
        if judged.exceptAll(valid).isEmpty() and valid.exceptAll(judged).isEmpty():
            break
        valid = judged
    role, route = F.col("role"), F.col("route")
    entitled: Column = F.lit(False)
    for name, allowed in ENTITLED.items():
        entitled |= (route == name) & F.coalesce(role.isin(*allowed), F.lit(False))
    restricted = requests.where("actor_id is not null").where(route.isin(*ENTITLED))
    forbidden = _with_role(restricted, roles).where(~entitled).withColumn("reason", F.lit("forbidden"))
    nobody = requests.where("actor_id is null and route <> 'register'").withColumns({"role": F.lit(None).cast("string"), "reason": F.lit("unauthenticated")})
    columns = ["request_id", "received_at", "route", "actor_id", "role", "reason"]
    return forbidden.select(columns).union(nobody.select(columns))
