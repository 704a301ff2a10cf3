"""Commit logs and versioned tables that stay consistent when a run is interrupted."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.operators.execution import broadcast_if_small
from skyledger.sources.filesystem import list_folder, exists, touch
from skyledger.sources.layers import empty_table, is_complete, write_layer

MAX_LOG_FOLDERS = 32


@dataclass(frozen=True)
class CommitLog:
    """A log of commits, each stored as a Parquet folder named by step number and visible only once fully written.

    Reading all commits gives an append-only table; reading the latest gives an atomically replaced snapshot.
    In both cases an interrupted write is invisible to readers, and the next write reuses its step number.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def steps(self) -> list[int]:
        """Return the step numbers of the completed commits."""
        steps = sorted(
            int(name) for name in list_folder(self.spark, self.path) if name.isdigit()
        )
        return (
            steps
            if steps and is_complete(self.spark, self._folder(steps[-1]))
            else steps[:-1]
        )

    def next_step(self) -> int:
        """Return the step number that the next ``append`` will use."""
        return max(self.steps(), default=-1) + 1

    def append(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next commit, conformed to the log's schema, and return the written rows."""
        return write_layer(
            df.selectExpr(*self.schema.names).to(self.schema),
            self._folder(self.next_step()),
        )

    def write_ahead(
        self,
        plan_changes: Callable[[], DataFrame],
        apply_changes: Callable[[DataFrame], None],
    ) -> None:
        """Commit the result of ``plan_changes()``, then pass the committed rows to ``apply_changes``.

        If an earlier call was interrupted while applying, its commit is replayed first, so ``apply_changes``
        must be idempotent.
        """
        self.apply_latest(apply_changes)
        self.append(plan_changes())
        self.apply_latest(apply_changes)
        self.compact()

    def apply_latest(self, apply_changes: Callable[[DataFrame], None]) -> None:
        """Pass the rows of the latest commit to ``apply_changes``, unless it is already marked as applied."""
        if self.steps() and not exists(self.spark, f"{self.latest_folder()}/_APPLIED"):
            apply_changes(self.latest())
            self.mark_applied()

    def mark_applied(self) -> None:
        """Mark the latest commit as applied."""
        touch(self.spark, f"{self.latest_folder()}/_APPLIED")

    def compact(self, max_folders: int = MAX_LOG_FOLDERS) -> None:
        """Write a compacted copy of the log if ``read`` would otherwise open more than ``max_folders`` folders."""
        if len(self._log_folders()) > max_folders:
            write_layer(
                self.read().hint("rebalance"),
                f"{self.path}/_compacted/{self.steps()[-1]:08d}",
            )

    def without_recorded(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows of ``df`` whose ``keys`` are not in the log."""
        if not self.steps():
            return df
        recorded_keys = broadcast_if_small(self.read().select(*keys).distinct())
        return df.join(recorded_keys, list(keys), "left_anti").selectExpr(*df.columns)

    def read(self) -> DataFrame:
        """Read the rows of all commits."""
        return self._read(self._log_folders())

    def latest(self) -> DataFrame:
        """Read the rows of the latest commit."""
        return self._read([self._folder(step) for step in self.steps()[-1:]])

    def latest_folder(self) -> str:
        """Return the path of the latest commit."""
        return self._folder(self.steps()[-1])

    def _log_folders(self) -> list[str]:
        for last_step in reversed(list_folder(self.spark, f"{self.path}/_compacted")):
            if is_complete(
                self.spark, compacted_path := f"{self.path}/_compacted/{last_step}"
            ):
                return [
                    compacted_path,
                    *(
                        self._folder(step)
                        for step in self.steps()
                        if step > int(last_step)
                    ),
                ]
        return [self._folder(step) for step in self.steps()]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _folder(self, step: int) -> str:
        return f"{self.path}/{step:08d}"
