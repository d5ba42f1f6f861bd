"""Splitting text the way line-oriented event jobs expect.

The split rule used throughout: cut at every delimiter, keep leading and inner
empty fields, drop empty fields at the end only.  So with ``_`` for a space,
``a__b__`` gives ``a, "", b``; ``_a`` gives ``"", a``; the empty text gives one
empty field; text made only of delimiters gives no field at all.

Everything is a JVM-side expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_keep_inner(text: Column, delimiter: str = " ") -> Column:
    """Array of fields of ``text`` split at the literal ``delimiter``.

    Trailing delimiters are stripped with an end-of-input anchor (``\\z``),
    never ``$``, which in Java regexes also matches before a final line break.
    """
    d = re.escape(delimiter)
    stripped = F.regexp_replace(text, f"(?:{d})+\\z", "")
    return (F.when(text.isNull(), F.lit(None))
            .when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, d, -1)))


def tokens(text: Column) -> Column:
    """Space-separated tokens (U+0020 only; tabs and CRs stay in tokens)."""
    return split_keep_inner(text, " ")


def field(fields: Column, index: int) -> Column:
    """1-based field of a split array, NULL when absent."""
    return F.get(fields, index - 1)


DECIMAL_INT = r"^-?[0-9]+\z"
DIGITS = r"^[0-9]+\z"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_long(text: Column, pattern: str = DECIMAL_INT) -> Column:
    """The text as a 64-bit integer when it matches ``pattern``, else NULL."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def parse_int(text: Column, pattern: str = DECIMAL_INT) -> Column:
    """The text as a 32-bit integer when it matches and fits, else NULL."""
    return F.when(text.rlike(pattern), text.try_cast("int"))


def parse_double(text: Column, pattern: str = PLAIN_DECIMAL) -> Column:
    """The text as a double when it is a plain finite decimal, else NULL."""
    return F.when(text.rlike(pattern), text.try_cast("double"))
