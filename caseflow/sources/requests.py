"""The write-request log: scan with a fixed schema, drop redeliveries, classify routes, parse bodies.

Every change job starts from :func:`requests_of`, which keeps only the routes it needs before
anything expensive happens: the route test is a pair of string predicates on the raw row, the
redelivery drop is a shuffle keyed by ``request_id`` (map-side partial aggregation first), and the
JSON body is parsed once into a VARIANT column ``doc`` that later field tests read without
re-parsing the text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.numbering import number_rows
from caseflow.sources.storage import stored
from caseflow.sources.tables import read_table

# Known routes: name, HTTP method, exact path shape ({id} = decimal digits).
ROUTES: tuple[tuple[str, str, str], ...] = (
    ("intake", "POST", r"^/api/incidents\z"),
    ("register", "POST", r"^/api/auth/register\z"),
    ("status", "POST", r"^/api/incidents/[0-9]+/status\z"),
    ("assign", "POST", r"^/api/incidents/[0-9]+/assignments\z"),
    ("resolve", "POST", r"^/api/incidents/[0-9]+/resolve\z"),
    ("patch_incident", "PUT", r"^/api/incidents/[0-9]+\z"),
    ("user_status", "PUT", r"^/api/users/[0-9]+/status\z"),
    ("user_role", "PUT", r"^/api/users/[0-9]+/role\z"),
    ("comment", "POST", r"^/api/incidents/[0-9]+/comments\z"),
    ("photo", "POST", r"^/api/incidents/[0-9]+/photos\z"),
    ("deactivate", "PUT", r"^/api/incidents/[0-9]+/assignments/[0-9]+\z"),
    ("read", "PUT", r"^/api/notifications/[0-9]+/read\z"),
    ("thread", "POST", r"^/api/forum/threads\z"),
    ("post", "POST", r"^/api/forum/threads/[0-9]+/posts\z"),
    ("react", "POST", r"^/api/forum/posts/[0-9]+/react\z"),
)
ROUTE_NAMES: tuple[str, ...] = tuple(r[0] for r in ROUTES)
UNKNOWN_ROUTE = "unknown"

# Order of arrival of requests.
ARRIVAL = ("received_at", "request_id")


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """Raw request log with its declared schema (redelivered copies included)."""
    return read_table(spark, root, "api_requests")


def route_of(method: Column, path: Column) -> Column:
    """Route name for a method and path, or 'unknown'. Case and spaces are taken as they are."""
    expr = None
    for name, verb, shape in ROUTES:
        test = (method == verb) & path.rlike(shape)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_ROUTE))


def numeric_segment(path: Column, position: int) -> Column:
    """The ``position``-th (1-based) all-digit segment of a path as bigint, else NULL."""
    digits = F.filter(F.split(path, "/"), lambda s: s.rlike(r"^[0-9]+\z"))
    return F.try_element_at(digits, F.lit(position)).try_cast("bigint")


def parsed_body(body: Column) -> Column:
    """The body as VARIANT, NULL when it is no JSON value or when anything follows the value.

    The parser ignores what comes after a value. No such text fits both into an object and a list.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return F.when(listed.isNotNull(), F.variant_get(inside, "$.body", "variant"))


def body_ok(body: Column, doc: Column) -> Column:
    """True when the body is NULL or a JSON object; false when it does not parse or is not an object."""
    return body.isNull() | (doc.isNotNull() & body.rlike(r"^[ \t\n\r]*\{"))


def classify(raw: DataFrame) -> DataFrame:
    """Add ``route`` to raw rows (no dedupe, no parsing)."""
    return raw.withColumn("route", route_of(F.col("method"), F.col("path")))


def requests_of(raw: DataFrame, routes: Iterable[str] | None = None) -> DataFrame:
    """Distinct requests of the given routes (all when None), with parsed ids and body.

    Columns: the raw columns, route, path_id, path_id2, doc (VARIANT or NULL), body_ok.
    Redelivered copies are identical rows, so filtering a route before dropping copies keeps
    exactly one row per distinct request of that route.
    """
    rows = classify(raw)
    if routes is not None:
        rows = rows.filter(F.col("route").isin(*list(routes)))
    # A stream keeps the ids it has seen for good: a first delivery may come at any time.
    rows = rows.dropDuplicates(["request_id"])
    doc = parsed_body(F.col("body"))
    return (
        rows.withColumn("path_id", numeric_segment(F.col("path"), 1))
        .withColumn("path_id2", numeric_segment(F.col("path"), 2))
        .withColumn("doc", doc)
        .withColumn("body_ok", body_ok(F.col("body"), F.col("doc")))
    )


def stored_routes(raw: DataFrame, routes: Iterable[str]) -> DataFrame:
    """The distinct raw rows of some routes, stored, for jobs that read several kinds of them."""
    rows = classify(raw).filter(F.col("route").isin(*list(routes)))
    return stored(rows.select(*raw.columns).dropDuplicates(["request_id"]))


def checked_requests(raw: DataFrame) -> DataFrame:
    """Distinct requests with route, path ids and body validity, and why no change job can apply them.

    ``reason`` is unknown_route first, then bad_json; only rows with a reason keep method, path and body.
    """
    reason = F.when(F.col("route") == UNKNOWN_ROUTE, F.lit("unknown_route")).when(~F.col("body_ok"), F.lit("bad_json"))
    texts = [F.when(F.col("reason").isNotNull(), F.col(name)).alias(name) for name in ("method", "path", "body")]
    return requests_of(raw).withColumn("reason", reason).select(
        "request_id", "received_at", "route", "path_id", "path_id2", "actor_id", "body_ok", "reason", *texts
    )


def ranked_requests(checked: DataFrame) -> DataFrame:
    """Checked requests with their arrival rank."""
    return number_rows(checked.drop("reason", "method", "path", "body"), list(ARRIVAL), name="arrival_rank")


def refused_requests(checked: DataFrame) -> DataFrame:
    """Checked requests that no change job can apply."""
    return checked.filter(F.col("reason").isNotNull()).select("request_id", "received_at", "method", "path", "body", "reason")


def parse_api_requests(raw: DataFrame) -> DataFrame:
    """One row per distinct request with route, path ids, body validity and arrival rank."""
    return ranked_requests(checked_requests(raw))


def quarantine_bad_requests(raw: DataFrame) -> DataFrame:
    """Distinct requests that no change job can apply: unknown route first, then bad JSON."""
    return refused_requests(checked_requests(raw))
