"""Tables that are replaced or extended while others read them.

Every write goes to a folder of its own, which counts only once Spark has marked it as
complete; that mark is a single file, so a table changes in one step on any file system. A
reader takes the newest whole version with all complete additions to it. Older versions
stay, so a reader that has begun keeps the table it began with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from doorgap.sources.store import Store


class LiveTable:
    """Table ``name`` of a workspace; ``delivered`` is what it holds before the first change.

    One job at a time may replace it. An addition has a label, and a label counts once: adding
    the same rows again after a restart changes nothing.
    """

    def __init__(self, store: Store, name: str, delivered: DataFrame | None = None) -> None:
        self.store, self.name, self.delivered = store, name, delivered

    def _versions(self) -> list[str]:
        return [n for n in self.store.names(self.name) if n.startswith("version-")]

    def _current(self) -> str:
        """The newest complete version; the delivered rows are version 0."""
        complete = (v for v in self._versions() if self.store.exists(f"{self.name}/{v}/whole/_SUCCESS"))
        return max(complete, default=f"version-{0:06}")

    def _added(self, version: str) -> list[str]:
        parts = self.store.names(f"{self.name}/{version}")
        return [p for p in parts if p != "whole" and self.store.exists(f"{self.name}/{version}/{p}/_SUCCESS")]

    def read(self, without: str | None = None) -> DataFrame | None:
        """All rows now, or none if nothing was ever written; without the additions whose label starts as said."""
        version = self._current()
        parts = [p for p in self._added(version) if without is None or not p.startswith(f"added-{without}")]
        if not version.endswith("-000000"):
            parts.append("whole")
        paths = [self.store.path(f"{self.name}/{version}/{p}") for p in parts]
        found = self.store.spark.read.parquet(*paths) if paths else None
        if version.endswith("-000000") and self.delivered is not None:
            return self.delivered if found is None else self.delivered.unionByName(found)
        return found

    def add(self, rows: DataFrame, label: str) -> DataFrame:
        """Add rows, unless an addition of that label is complete; returns the added ones."""
        place = f"{self.name}/{self._current()}/added-{label}"
        return self.store.read(place) if self.store.exists(f"{place}/_SUCCESS") else self.store.write(rows, place)

    def labels(self) -> list[str]:
        """Labels of the additions to this version, those that a stop cut short included."""
        parts = self.store.names(f"{self.name}/{self._current()}")
        return [p.removeprefix("added-") for p in parts if p != "whole"]

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows``, which may be computed from this table, its whole content."""
        newest = max((int(v.rpartition("-")[2]) for v in self._versions()), default=0)
        return self.store.write(rows, f"{self.name}/version-{newest + 1:06}/whole", mode="errorifexists")
