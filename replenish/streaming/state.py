"""Versioned keyed tables maintained by micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.sources import TableStore

_PREFIX = "v="


class VersionedTable:
    """A keyed table stored as one complete version per micro-batch.

    ``upsert`` replaces the rows of the keys present in the update;
    ``accumulate`` adds numeric deltas per key. Both read the latest
    complete version older than the batch, so replaying a batch id gives
    the same version. Only completely written versions count.
    """

    def __init__(self, store: TableStore, name: str, keys: list[str]):
        self.store = store
        self.name = name
        self.keys = keys

    def _versions(self) -> list[int]:
        found = [n for n in self.store.names(self.name) if self.store.exists(f"{self.name}/{n}")]
        return [int(n.removeprefix(_PREFIX)) for n in found]

    def _path(self, version: int) -> str:
        return f"{self.name}/{_PREFIX}{version:012d}"

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version (older than ``before`` if given)."""
        versions = [v for v in self._versions() if before is None or v < before]
        return self.store.read(self._path(versions[-1])) if versions else None

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """New version: exactly ``rows``."""
        return self.store.write(rows, self._path(batch_id))

    def upsert(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """New version: previous rows of other keys plus ``updates``."""
        prev = self.latest(before=batch_id)
        new = updates if prev is None else prev.join(
            updates.select(*self.keys), self.keys, "left_anti").unionByName(updates)
        return self.store.write(new, self._path(batch_id))

    def accumulate(self, deltas: DataFrame, batch_id: int, value_cols: list[str],
                   how: str = "sum") -> DataFrame:
        """New version: per key, previous values combined with ``deltas`` (sum or max)."""
        prev = self.latest(before=batch_id)
        rows = deltas if prev is None else prev.unionByName(deltas)
        agg = F.sum if how == "sum" else F.max
        new = rows.groupBy(*self.keys).agg(*[agg(c).alias(c) for c in value_cols])
        return self.store.write(new, self._path(batch_id))
