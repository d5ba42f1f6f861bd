"""Texts as arrays of folded letters, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

PIECE = 1 << 18


@lru_cache(maxsize=1)
def folded_letters() -> np.ndarray:
    """Code point -> its lower-case letter or digit, or 0 for everything else."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalnum():
            table[i] = ord(c.lower()[0])
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


class Piece(NamedTuple):
    """Folded letters of several texts with a 0 before, between and after them.

    `borders` has the places of the zeros before each part, `rows` the text it is from.
    """

    rows: np.ndarray
    borders: np.ndarray
    letters: np.ndarray

    def spread(self, values: np.ndarray) -> np.ndarray:
        """A value for each part, repeated over its letters and the zero before them."""
        return np.repeat(values, np.diff(np.append(self.borders, len(self.letters))))


def pieces(texts: list[str | None], overlap: int = 0, size: int = PIECE) -> Iterator[Piece]:
    """All texts, joined into pieces of about `size` letters.

    A longer text is spread over several parts, each of which starts with the last
    `overlap` letters of the part before. Null texts count as empty.
    """
    fold = folded_letters()
    rows: list[int] = []
    parts: list[np.ndarray] = []
    held = 0

    def joined() -> Piece:
        letters = np.zeros(held + len(parts) + 1, np.uint32)
        borders = np.cumsum([0, *(len(p) + 1 for p in parts)])[:-1]
        for border, part in zip(borders, parts, strict=True):
            letters[border + 1:border + 1 + len(part)] = part
        return Piece(np.array(rows), borders, letters)

    for row, text in enumerate(texts):
        codes = fold[code_points(text or "")]
        for at in range(0, max(1, len(codes)), size):
            part = codes[max(0, at - overlap):at + size]
            rows.append(row)
            parts.append(part)
            held += len(part)
            if held >= size:
                yield joined()
                rows, parts, held = [], [], 0
    if parts:
        yield joined()


def sampled_rows(rows: DataFrame, most: int, longest: int) -> list[Row]:
    """At most `most` rows with doc_id and text, drawn by hash; of longer texts a passage.

    The draw and the place of a passage depend on the rows' content alone, so they are the
    same however the table is split. Only the sample reaches the driver.
    """
    total = rows.count()
    if not total:
        return []
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    places = F.greatest(F.length("text") - longest + 1, F.lit(1))
    passage = F.substring("text", F.pmod(F.xxhash64("text"), places).cast("int") + 1, F.lit(longest))
    return (rows.withColumn("draw", draw)
            .where(F.col("draw") < int(min(1.0, 1.5 * most / total) * (1 << 30)))
            .withColumn("text", passage)
            .orderBy("draw", "doc_id").limit(most).drop("draw").collect())
