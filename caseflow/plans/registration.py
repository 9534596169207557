"""Bulk registration and insert-or-ignore of users.

Registration accepts requests greedily in arrival order: a request whose phone or e-mail was
taken by an earlier *accepted* request is refused, while refused requests block nothing. That
order dependence is resolved in rounds. In each round every undecided request that has no
earlier undecided request sharing its phone or e-mail is accepted, and all others that share a
key with an accepted one are refused at once. So a key shared by any number of requests takes one
round; more are needed only for chains, where a refused request blocked another by its other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions import body as J
from caseflow.functions.text import ends_with_any, trimmed
from caseflow.operators.numbering import append_ids
from caseflow.plans.commands import _reason
from caseflow.schema import ALLOWED_EMAIL_SUFFIXES, LOCKED_CREDENTIAL, ROLES
from caseflow.sources.requests import requests_of
from caseflow.sources.storage import stored

ARRIVAL = ["received_at", "request_id"]
MIN_PASSWORD = 6


def _doc() -> Column:
    return F.col("doc")


def registration_requests(raw: DataFrame) -> DataFrame:
    """Distinct register requests with trimmed fields and the first per-row rule they break."""
    doc = _doc()
    df = requests_of(raw, ["register"]).select(
        "request_id", "received_at", "body_ok",
        trimmed(J.as_text(doc, "name")).alias("name"),
        trimmed(J.as_text(doc, "email")).alias("email"),
        trimmed(J.as_text(doc, "phone")).alias("phone"),
        J.as_text(doc, "password").alias("password"),
        J.as_text(doc, "role").alias("given_role"),
    )

    def missing(c: str) -> Column:
        return F.col(c).isNull() | (trimmed(F.col(c)) == "")

    reason = _reason(
        (~F.col("body_ok"), "bad_json"),
        (missing("name") | missing("email") | missing("password"), "missing_field"),
        (F.char_length("password") < MIN_PASSWORD, "weak_password"),
        (~ends_with_any(F.col("email"), ALLOWED_EMAIL_SUFFIXES), "bad_domain"),
    )
    # Passwords end here: nothing later stores or returns them.
    return df.withColumn("reason", reason).withColumn("phone", F.when(F.col("phone") != "", F.col("phone"))).drop("password")


def _first_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """The earliest request of each value of ``key``."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("seq").alias(name))


def _first_if_shared(df: DataFrame, key: str, name: str) -> DataFrame:
    """The earliest request of each value of ``key`` that several requests have.

    Stored, as Spark splits the rows of a hot key only where no aggregate feeds the join.
    """
    firsts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("seq").alias(name), F.count("*").alias("n"))
    return stored(firsts.filter("n > 1").drop("n"))


def decide_registrations(candidates: DataFrame, users: DataFrame) -> DataFrame:
    """request_id + ``reason`` (NULL = accepted) for candidates that passed the per-row rules.

    ``candidates``: request_id, received_at, phone (NULL when empty), email.
    """
    arrival = F.struct(*[F.col(c) for c in ARRIVAL])
    cands = candidates.withColumn("seq", arrival)
    stored_phones = users.select(F.col("phone").alias("__p")).filter(F.col("__p").isNotNull()).distinct()
    stored_emails = users.select(F.col("email").alias("__e")).filter(F.col("__e").isNotNull()).distinct()
    cands = stored(
        cands.join(stored_phones.withColumn("__stored_phone", F.lit(True)), F.col("phone") == F.col("__p"), "left")
        .join(stored_emails.withColumn("__stored_email", F.lit(True)), F.col("email") == F.col("__e"), "left")
        .drop("__p", "__e")
    )
    stored_phone = F.coalesce(F.col("__stored_phone"), F.lit(False))
    stored_email = F.coalesce(F.col("__stored_email"), F.lit(False))
    # A stored phone refuses at once (the phone rule comes first). A stored e-mail refuses too,
    # but the reason depends on whether an earlier accepted request took the phone, so those
    # requests are judged after the rounds; being refused, they block nobody.
    decided = cands.filter(stored_phone).select("request_id", F.lit("phone_taken").alias("reason"))
    deferred = cands.filter(~stored_phone & stored_email).select("request_id", "seq", "phone")
    undecided = stored(cands.filter(~stored_phone & ~stored_email).select("request_id", "seq", "phone", "email"))
    accepted = undecided.limit(0)
    while not undecided.isEmpty():
        first = F.coalesce(F.col("__mp") == F.col("seq"), F.lit(True)) & F.coalesce(F.col("__me") == F.col("seq"), F.lit(True))
        marked = stored(
            undecided.join(_first_if_shared(undecided, "phone", "__mp"), "phone", "left")
            .join(_first_if_shared(undecided, "email", "__me"), "email", "left")
            .select("request_id", "seq", "phone", "email", first.alias("first"))
        )
        taken = marked.filter("first").drop("first")
        phones = taken.filter("phone is not null").select("phone", F.lit(True).alias("phone_taken"))
        emails = taken.filter("email is not null").select("email", F.lit(True).alias("email_taken"))
        others = stored(marked.filter("not first").drop("first").join(phones, "phone", "left").join(emails, "email", "left"))
        accepted = accepted.unionByName(taken)
        decided = decided.unionByName(others.filter("phone_taken").select("request_id", F.lit("phone_taken").alias("reason")))
        # Refused by its e-mail; whether its phone is taken too shows only when all are decided.
        deferred = deferred.unionByName(others.filter("phone_taken is null and email_taken").select(deferred.columns))
        undecided = others.filter("phone_taken is null and email_taken is null").select(undecided.columns)
    decided = decided.unionByName(accepted.select("request_id", F.lit(None).cast("string").alias("reason")))
    late = deferred.join(_first_by(accepted, "phone", "__ap"), "phone", "left").select(
        "request_id",
        F.when(F.coalesce(F.col("__ap") < F.col("seq"), F.lit(False)), F.lit("phone_taken"))
        .otherwise(F.lit("email_taken"))
        .alias("reason"),
    )
    return decided.unionByName(late)


def judged_registrations(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Every distinct register request with its fields and ``reason`` (NULL = accepted)."""
    reqs = stored(registration_requests(raw))
    failed = reqs.filter(F.col("reason").isNotNull())
    passed = reqs.filter(F.col("reason").isNull()).drop("reason")
    decisions = decide_registrations(passed.select("request_id", "received_at", "phone", "email"), users)
    return stored(failed.unionByName(passed.join(decisions, "request_id")))


def ingest_users(judged: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted registrations as new users, ids after the stored maximum in arrival order."""
    accepted = judged.filter(F.col("reason").isNull())
    numbered = append_ids(accepted, users, "user_id", ARRIVAL, "user_id")
    role = F.when(F.col("given_role").isin(*ROLES), F.col("given_role")).otherwise(F.lit("User"))
    return numbered.select(
        "user_id", "request_id", "name", "email", "phone", role.alias("role"),
        (role == "User").alias("is_active"), F.col("received_at").alias("created_at"),
    )


def refused_registrations(judged: DataFrame) -> DataFrame:
    """Registration requests refused, with the first failing reason."""
    return judged.filter(F.col("reason").isNotNull()).select("request_id", "received_at", "reason")


def user_rows(new_users: DataFrame, columns: list[str]) -> DataFrame:
    """New users as rows of the users table. Their credential is locked until they set a password."""
    return new_users.withColumn("password_hash", F.lit(LOCKED_CREDENTIAL)).select(columns)


def append_ignore_users(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Insert-or-ignore on the unique e-mail: first new row per e-mail, stored e-mails kept."""
    rows = requests_of(raw, ["register"]).filter(F.col("body_ok")).select(
        "request_id", "received_at", trimmed(J.as_text(_doc(), "email")).alias("email")
    ).filter(F.col("email").isNotNull() & (F.col("email") != ""))
    first = rows.groupBy("email").agg(F.min(F.struct(*ARRIVAL)).alias("__first"))
    kept = (
        rows.join(first, "email")
        .filter(F.struct(*ARRIVAL) == F.col("__first"))
        .join(users.select("email"), "email", "left_anti")
    )
    numbered = append_ids(kept, users, "user_id", ARRIVAL, "user_id")
    return numbered.select("user_id", "request_id", "email")
