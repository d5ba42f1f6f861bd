"""Typed access to JSON text through Spark's VARIANT type.

A record is an object only when the whole text parses as one JSON value whose
type is an object; JSON ``null``, arrays, numbers and text that does not parse
are not.  Field values are taken only when the JSON type is right: a number in
a string field gives NULL rather than the number's text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# Whole numbers beyond 64 bits.
LONG_INTEGER = r"^DECIMAL\((19|[23][0-9]),0\)\z"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once per row.

    Spark copies a plain expression to every place that uses it, so that text would be
    parsed once for each field taken from it.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else NULL.

    The VARIANT parser stops after the first complete value.  The text is therefore
    parsed as the first element of an array whose second and last element is a string
    longer than the text.  Text that goes on after its object cannot hold such a string,
    so it displaces it.
    """
    mark = F.repeat(F.lit("x"), F.length(text) + 1)

    def alone(parsed: Column) -> Column:
        value = F.try_variant_get(parsed, "$[0]", "variant")
        ended = ((F.length(F.try_variant_get(parsed, "$[1]", "string")) > F.length(text))
                 & F.try_variant_get(parsed, "$[2]", "variant").isNull())
        return F.when(F.schema_of_variant(value).startswith("OBJECT") & ended, value)

    return bound(F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "'), mark, F.lit('"]'))), alone)


def _path(name: str) -> str:
    return f"$['{name}']"


def string_field(obj: Column, name: str) -> Column:
    """A JSON string field, escapes decoded; NULL when missing or not a string."""
    path = _path(name)
    value = F.try_variant_get(obj, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING",
                  F.try_variant_get(obj, path, "string"))


def integer_field(obj: Column, name: str) -> Column:
    """A JSON integer field as BIGINT; NULL when missing, null or another type.

    Integers of up to 38 digits beyond 64 bits count as the nearest 64-bit number.
    """
    path = _path(name)
    kind = F.schema_of_variant(F.try_variant_get(obj, path, "variant"))
    long_value = F.try_variant_get(obj, path, "decimal(38,0)")
    nearest = F.greatest(F.least(long_value, F.lit((1 << 63) - 1)), F.lit(-(1 << 63) + 1))
    return (F.when(kind.isin(*INTEGER_TYPES), F.try_variant_get(obj, path, "bigint"))
            .when(kind.rlike(LONG_INTEGER), nearest.cast("bigint")))


def integer_or_digits_field(obj: Column, name: str) -> Column:
    """BIGINT from a JSON integer or a string of decimal digits, else NULL."""
    path = _path(name)
    value = F.try_variant_get(obj, path, "variant")
    kind = F.schema_of_variant(value)
    as_text = F.try_variant_get(obj, path, "string")
    return (F.when(kind.isin(*INTEGER_TYPES), F.try_variant_get(obj, path, "bigint"))
            .when((kind == "STRING") & as_text.rlike(r"^[0-9]+\z"),
                  as_text.try_cast("bigint")))
