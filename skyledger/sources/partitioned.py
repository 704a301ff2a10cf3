"""Updates and upserts on partitioned Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from skyledger.operators.keys import first_per_key
from skyledger.sources.filesystem import (
    list_folder,
    exists,
    make_folder,
    move_folder,
    touch,
    work_folder,
)
from skyledger.sources.layers import (
    cluster_by_partition,
    empty_table,
    is_complete,
    mark_complete,
    move_partitions,
    list_partitions,
    read_layer,
    scratch_table,
    write_layer,
    write_partitioned,
)

# Spark's placeholder for a null value in a partition path.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table with integer partition columns. Updates rewrite only the affected partitions.

    Spark overwrites partitions one at a time, so an interruption could lose the only copy of some rows. New
    partitions are therefore written to a staging folder and then moved into place; an interrupted swap is completed
    on the next read. Replaced files are kept in ``_replaced``, which may be cleared at any time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    by: Sequence[str]

    def exists(self) -> bool:
        """Return whether the initial write has completed."""
        return is_complete(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not self.exists():
            return empty_table(self.spark, self.schema)
        self._finish_interrupted_swaps()
        return read_layer(self.spark, self.path, self.schema)

    def partition_name(self, values: Sequence[int | None]) -> str:
        """Return the partition name for the given values. Extra values are ignored."""
        partition_spec = zip(self.by, values, strict=False)
        return "/".join(
            f"{name}={_NULL_PARTITION if value is None else value}"
            for name, value in partition_spec
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions present in ``rows``."""
        return [
            self.partition_name(values)
            for values in rows.select(*self.by).distinct().collect()
        ]

    def is_in(self, partitions: Sequence[str]) -> Column:
        """Build a predicate matching the named partitions. On the table itself, it enables partition pruning."""
        return self._partition().isin(list(partitions))

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the existing data for the partitions present in ``rows``."""
        return (
            self.read().filter(self.is_in(self.partitions_of(rows)))
            if self.exists()
            else self.read()
        )

    def append(self, rows: DataFrame, shuffle: bool = True) -> None:
        """Append rows without rewriting existing files. Not atomic. Disable ``shuffle`` for presorted rows."""
        if self.exists():
            (cluster_by_partition(rows, self.by) if shuffle else rows).write.parquet(
                self.path, "append", list(self.by)
            )
        else:
            self.replace_partitions(rows, shuffle=shuffle)

    def replace_partitions(
        self,
        rows: DataFrame,
        extra_partitions: Sequence[str] = (),
        shuffle: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``rows``, plus ``extra_partitions`` even if that leaves them empty.

        ``rows`` may be derived from this table. Disable ``shuffle`` if they are already sorted by partition.
        """
        write = write_partitioned if shuffle else write_layer
        if not self.exists():
            write(rows, self.path, self.by)
            return
        self._finish_interrupted_swaps()
        with work_folder(self.spark, self._swaps) as folder:
            write(rows, f"{folder}/new", self.by)
            for partition in extra_partitions:
                make_folder(self.spark, f"{folder}/new/{partition}")
            mark_complete(self.spark, folder)
            self._swap_in(folder)

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently insert or replace rows by key. The key must determine the partition."""
        with scratch_table(self.spark, changes) as rows:
            if self.exists():
                existing = self.read_partitions_of(rows).withColumn(
                    "_stored", lit(True)
                )
                combined = existing.unionByName(rows.withColumn("_stored", lit(False)))
                rows = first_per_key(combined, keys, ["_stored"]).drop("_stored")
            self.replace_partitions(rows)

    @property
    def _swaps(self) -> str:
        return f"{self.path}/_swaps"

    def _partition(self) -> Column:
        values = {
            name: coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
            for name in self.by
        }
        return concat_ws(
            "/", *(concat(lit(f"{name}="), value) for name, value in values.items())
        )

    def _swap_in(self, folder: str) -> None:
        """Move all old files out, then all new files in. Both phases are safe to retry, even where moves are copies."""
        if not exists(self.spark, f"{folder}/_VACATED"):
            backup_dir = f"{self.path}/_replaced/{folder.rpartition('/')[2]}"
            for partition in list_partitions(self.spark, f"{folder}/new", self.by):
                move_folder(
                    self.spark, f"{self.path}/{partition}", f"{backup_dir}/{partition}"
                )
            touch(self.spark, f"{folder}/_VACATED")
        move_partitions(self.spark, f"{folder}/new", self.path, self.by)

    def _finish_interrupted_swaps(self) -> None:
        for swap_id in list_folder(self.spark, self._swaps):
            if is_complete(self.spark, f"{self._swaps}/{swap_id}"):
                self._swap_in(f"{self._swaps}/{swap_id}")
