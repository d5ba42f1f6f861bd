"""Point lookups in Parquet files that are sorted by their key.

The footers of the files tell the smallest and the greatest key of every row group.  A
lookup opens the one group that can hold its key and remembers it for the next ones, so no
task ever loads the whole table.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import lru_cache

from pyspark.sql import DataFrame

GROUP_BYTES = 1 << 20


def write_sorted(rows: DataFrame, key: str, path: str) -> None:
    """Write rows with distinct keys for lookups; those without a key are left out."""
    (rows.where(f"{key} is not null").repartitionByRange(key).sortWithinPartitions(key)
     .write.option("parquet.block.size", GROUP_BYTES).parquet(path))


class SortedFiles:
    """Answers ``get(key)`` with the ``value`` of the row that has it, or None."""

    def __init__(self, path: str, key: str, value: str, groups_kept: int = 32) -> None:
        from pyarrow import dataset

        self.key, self.value = key, value
        groups = []
        for file in dataset.dataset(path, format="parquet", exclude_invalid_files=True).get_fragments():
            for group in file.split_by_row_group():
                if group.count_rows():
                    limits = group.row_groups[0].statistics[key]
                    groups.append((limits["min"], limits["max"], group))
        self.groups = sorted(groups, key=lambda g: g[:2])
        self.firsts = [g[0] for g in self.groups]
        self.loaded = lru_cache(groups_kept)(self._load)

    def _load(self, place: int) -> dict:
        rows = self.groups[place][2].to_table(columns=[self.key, self.value])
        return dict(zip(*(rows[c].to_pylist() for c in (self.key, self.value)), strict=True))

    def get(self, key: object) -> object:
        place = -1 if key is None else bisect_right(self.firsts, key) - 1
        if place < 0 or key > self.groups[place][1]:
            return None
        return self.loaded(place).get(key)
