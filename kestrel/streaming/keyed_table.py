"""A table with one row per key, kept up to date by the batches of a stream.

Every batch is reduced to a row per key and written as a run of its own, so its cost
follows the new data and not the table. When ``RUNS_AT_ONCE`` runs of about equal size
have gathered, they are merged into one; a row is therefore rewritten only a few times
however long the stream lasts. Readers merge the runs that are left.

A run is named after the batches in it. A batch that is repeated after a crash replaces
its own run, or is skipped if a finished run holds it already, so nothing is lost or
counted twice. Runs that were merged into a later one are no longer read; they stay on
disk until the owner of the table removes them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import list_dir, path_exists

RUNS_AT_ONCE = 8


@dataclass(frozen=True, order=True)
class Run:
    """The merged rows of batches ``first`` to ``last``, after ``level`` rounds of merging."""

    first: int
    last: int
    level: int

    @property
    def name(self) -> str:
        return f"batches-{self.first}-{self.last}-level-{self.level}"


class KeyedTable:
    """``merge`` reduces rows to one per key; merging merged rows again must give the same result."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], runs_at_once: int = RUNS_AT_ONCE):
        self.spark, self.path, self.merge, self.runs_at_once = spark, path.rstrip("/"), merge, runs_at_once

    def runs(self) -> list[Run]:
        """The finished runs that no other run contains, in order."""
        found = []
        for name in list_dir(self.spark, self.path):
            match = re.fullmatch(r"batches-(\d+)-(\d+)-level-(\d+)", name)
            if match and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                found.append(Run(*map(int, match.groups())))
        inside = lambda a, b: a != b and b.first <= a.first and a.last <= b.last and a.level < b.level
        return sorted(r for r in found if not any(inside(r, other) for other in found))

    def _rows(self, runs: list[Run]) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(f"{self.path}/{run.name}") for run in runs])

    def _write(self, rows: DataFrame, run: Run) -> None:
        self.merge(rows).write.mode("overwrite").parquet(f"{self.path}/{run.name}")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of one batch; batches come in rising order, or again after a crash."""
        if not any(run.first <= batch_id <= run.last for run in self.runs()):
            self._write(rows, Run(batch_id, batch_id, 0))
        while True:
            runs = self.runs()
            latest = [run for run in runs if run.level == runs[-1].level]
            if len(latest) < self.runs_at_once:
                return
            self._write(self._rows(latest), Run(latest[0].first, latest[-1].last, latest[0].level + 1))

    def read(self) -> DataFrame | None:
        """The table as it stands, or None before the first batch."""
        runs = self.runs()
        if len(runs) < 2:
            return self._rows(runs) if runs else None
        return self.merge(self._rows(runs))
