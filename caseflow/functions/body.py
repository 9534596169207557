"""Typed access to fields of JSON request bodies held as a VARIANT column.

A request body is parsed once (``try_parse_json``) into a VARIANT; every field test below reads
that binary value without re-parsing the text. The helpers separate what a plain JSON-to-string
extraction would merge: a missing key, a JSON null, the string "12", the number 12 and the
string "12abc".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_DIGITS = r"^[0-9]+\z"


def field(body: Column, name: str) -> Column:
    """The raw VARIANT of a top-level field; SQL NULL when the key is missing."""
    return F.variant_get(body, f"$.{name}", "variant")


def kind(body: Column, name: str) -> Column:
    """JSON type name of a field: BIGINT, STRING, BOOLEAN, VOID (JSON null), ARRAY<..>, ...

    SQL NULL when the key is missing.
    """
    return F.schema_of_variant(field(body, name))


def text(body: Column, name: str) -> Column:
    """The field as text when it is a JSON string, else NULL."""
    return F.when(kind(body, name) == "STRING", F.try_variant_get(body, f"$.{name}", "string"))


def as_text(body: Column, name: str) -> Column:
    """The field rendered as text whatever its JSON type (numbers as digits); NULL if null/missing."""
    return F.try_variant_get(body, f"$.{name}", "string")


def is_absent(body: Column, name: str) -> Column:
    """True when the key is missing or holds JSON null."""
    k = kind(body, name)
    return k.isNull() | (k == "VOID")


def is_integer(body: Column, name: str) -> Column:
    """True when the field is a JSON integer or a string of decimal digits."""
    k = kind(body, name)
    return F.coalesce(
        k.isin(*_INTEGER_KINDS)
        | ((k == "STRING") & F.try_variant_get(body, f"$.{name}", "string").rlike(_DIGITS)),
        F.lit(False),
    )


def integer(body: Column, name: str) -> Column:
    """The field as bigint when it is a JSON integer or a digit string, else NULL."""
    return F.when(is_integer(body, name), F.try_variant_get(body, f"$.{name}", "bigint"))


def is_given(body: Column, name: str) -> Column:
    """Truthiness of a request value: missing, null, '', 0 and false are not given."""
    k = kind(body, name)
    s = F.try_variant_get(body, f"$.{name}", "string")
    numeric_zero = (k.isin(*_INTEGER_KINDS) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")) & (
        F.try_variant_get(body, f"$.{name}", "double") == 0
    )
    falsy = (
        k.isNull()
        | (k == "VOID")
        | ((k == "STRING") & (s == ""))
        | ((k == "BOOLEAN") & (s == "false"))
        | numeric_zero
    )
    return ~F.coalesce(falsy, F.lit(False))


def boolean(body: Column, name: str) -> Column:
    """JSON boolean, or the strings 'true'/'false' in any case, as boolean; NULL otherwise."""
    k = kind(body, name)
    s = F.lower(F.try_variant_get(body, f"$.{name}", "string"))
    return F.when(k == "BOOLEAN", s == "true").when((k == "STRING") & s.isin("true", "false"), s == "true")


def is_boolean_like(body: Column, name: str) -> Column:
    """True when ``boolean`` yields a value (JSON boolean or a 'true'/'false' string)."""
    return boolean(body, name).isNotNull()


def string_array(body: Column, name: str) -> Column:
    """A JSON array field as array<string>; NULL when missing, null or not an array."""
    return F.when(kind(body, name).startswith("ARRAY"), F.try_variant_get(body, f"$.{name}", "array<string>"))


def array_length(body: Column, name: str) -> Column:
    """Number of elements of a JSON array field; 0 when missing, null or not an array."""
    items = string_array(body, name)
    return F.when(items.isNull(), F.lit(0)).otherwise(F.size(items))
