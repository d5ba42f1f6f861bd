"""Python functions that return rows, for use in SQL.

After ``register(spark)``, a query joins each row with the rows that a function makes of
it: ``SELECT line_id, pos, token FROM text_lines, LATERAL split_words(line)``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf


def _invalid(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers are only told apart from other types, so their digits are not read.
DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=_invalid)
TYPES = {str: "string", int: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


class JsonFields:
    """Name and type of every field of a JSON object; nothing for any other text.

    The last one of repeated names counts.  Half of a surrogate pair in a name becomes a
    question mark.  Objects nested too deeply for Python's parser count as no JSON.
    """

    def eval(self, text: str) -> Iterator[tuple[str, str]]:
        try:
            found = DECODER.decode(text or "")
        except (ValueError, RecursionError):
            return
        if isinstance(found, dict):
            for name, value in found.items():
                yield name.encode("utf-8", "replace").decode("utf-8"), TYPES[type(value)]


class SplitWords:
    """Place and text of each token between single spaces, without empty ones at the end."""

    def eval(self, text: str) -> Iterator[tuple[int, str]]:
        kept = (text or "").rstrip(" ")
        if kept or text == "":
            yield from enumerate(kept.split(" "))


def register(spark: SparkSession) -> None:
    """Make ``json_fields`` and ``split_words`` known to SQL."""
    spark.udtf.register("json_fields", udtf(JsonFields, returnType="field STRING, type STRING"))
    spark.udtf.register("split_words", udtf(SplitWords, returnType="pos INT, token STRING"))
