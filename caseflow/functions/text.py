"""String predicates and parsers used by filters, validators and registration rules."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def leading_int(value: Column) -> Column:
    """Integer value of the leading digits of a text, like a query-string ``parseInt``.

    '12abc' -> 12, ' 7' -> 7, '-3x' -> -3, 'abc' -> NULL. Values outside bigint give NULL.
    """
    digits = F.regexp_extract(value, r"^\s*([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def ends_with_any(value: Column, suffixes: Iterable[str]) -> Column:
    """True when the text ends, case-sensitively and untrimmed, with one of the suffixes."""
    tests = [value.endswith(s) for s in suffixes]
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def is_hashed_credential(credential: Column) -> Column:
    """True when a stored credential is in the salted-hash form (starts with '$2')."""
    return F.coalesce(credential.startswith("$2"), F.lit(False))


def trimmed(value: Column) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks, other Unicode spaces)."""
    return F.regexp_replace(value, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
