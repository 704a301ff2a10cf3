"""The four warehouse tables, with exactly-once loading from staged files."""

import datetime as dt
import logging
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from skyledger.functions.file_names import target_table
from skyledger.functions.measures import sum_or_zero
from skyledger.operators.execution import collect_metrics, ensure_parallelism
from skyledger.schemas import GOLD_TARGETS, GoldTarget, flat_schema
from skyledger.session import run_concurrently
from skyledger.sources import catalog
from skyledger.sources.filesystem import exists
from skyledger.sources.layers import empty_table, write_layer
from skyledger.sources.ledger import CommitLog
from skyledger.sources.staged_parquet import (
    data_files,
    decode_files,
    inspect_files,
    outcomes,
    select_target_rows,
)

log = logging.getLogger(__name__)

DEFAULT_BACKFILL_CUTOFF = dt.datetime(2022, 1, 1, tzinfo=dt.UTC)

_LINEAGE_SCHEMA = flat_schema(
    "source_path string, load_phase string, arrived_at timestamp, row_index bigint, load_id int"
)
LOAD_LOG_SCHEMA = flat_schema("""
    path string, table_name string, status string, rows_loaded bigint, misfit_cells bigint, error string
""")

# The ``load_id`` of rows published from the lake's Gold tables. Load IDs for staged files start at 0.
GOLD_LOAD_ID = -1


def find_unprocessed_files(
    staged_files: DataFrame, load_log: CommitLog, targets: Sequence[GoldTarget]
) -> DataFrame:
    """Return the data files for ``targets`` that are not yet in the load log.

    Files are selected by path first, so the content scan can skip anything older than the oldest unprocessed file.
    """
    files = load_log.without_recorded(data_files(staged_files, targets), "path")
    if not load_log.steps():
        return files
    since = collect_metrics(files, since=F.min(unix_micros("arrived_at")))["since"]
    return files.filter(col("arrived_at") >= timestamp_micros(lit(since)))


def record_outcomes(file_outcomes: DataFrame, load_log: CommitLog) -> None:
    """Append file outcomes to the load log: ``loaded`` with row and invalid cell counts, or ``failed`` with the error."""
    status = when(isnull("error"), "loaded").otherwise("failed")
    entries = file_outcomes.withColumns(
        {"status": status, "rows_loaded": col("file_rows")}
    )
    if (
        not load_log.append(entries.hint("rebalance"))
        .filter("status = 'failed' OR misfit_cells > 0")
        .isEmpty()
    ):
        log.warning(
            "Some staged files could not be read or had cells that do not fit; see %s",
            load_log.path,
        )
    load_log.compact()


class Warehouse:
    """Typed tables in a catalog namespace, with a load log that records the outcome of each file.

    Each load of staged files writes one ``load_id`` partition per table, then commits to the log. A load interrupted
    before the commit is retried with the same ID and overwrites its partial output, so no file is lost or duplicated.
    Rows include their ``source_path`` and ``load_phase``. A separate partition mirrors the lake's Gold table. Only one
    load may run at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        namespace: str | None = None,
        targets: Sequence[GoldTarget] = GOLD_TARGETS,
    ):
        self.spark = spark
        self.folder = folder
        self.targets = targets
        self.namespace = namespace or catalog.namespace_for(folder)
        self.load_log = CommitLog(spark, f"{folder}/load_log", LOAD_LOG_SCHEMA)
        schemas = {
            target.table: StructType([*target.schema, *_LINEAGE_SCHEMA])
            for target in targets
        }
        catalog.create_tables(spark, self.namespace, folder, schemas, by=["load_id"])

    def table(self, target: GoldTarget) -> DataFrame:
        """Return the target table's rows from committed loads."""
        self.spark.catalog.refreshTable(self._name(target))
        return self.spark.table(self._name(target)).filter(
            col("load_id") < self.load_log.next_step()
        )

    def published(self, target: GoldTarget) -> DataFrame:
        """Return the rows written by ``publish``, projected to the Gold schema."""
        return (
            self.table(target)
            .filter(col("load_id") == GOLD_LOAD_ID)
            .selectExpr(*target.schema.names)
        )

    def publish(self, target: GoldTarget, gold_path: str) -> DataFrame:
        """Sync the table's Gold partition from ``gold_path`` and return its rows. Rows from staged files are kept."""
        catalog.load_by_name(
            self.spark,
            gold_path,
            self._name(target),
            target.schema,
            load_id=GOLD_LOAD_ID,
        )
        return self.published(target)

    def load(self, staged_files: DataFrame, phase: str) -> None:
        """Append the unprocessed data files in ``staged_files`` to their tables, matching columns by name."""
        load_id = self.load_log.next_step()
        self._blank_leftovers(load_id)
        files = find_unprocessed_files(staged_files, self.load_log, self.targets)
        with ExitStack() as cleanup:

            def load_target(target: GoldTarget) -> DataFrame:
                target_files = files.filter(col("path").startswith(f"{target.folder}/"))
                decoded = decode_files(
                    ensure_parallelism(target_files, among=len(self.targets)), target
                ).persist()
                cleanup.callback(decoded.unpersist)
                rows = select_target_rows(decoded, target).withColumns(
                    {"source_path": col("path"), "load_phase": lit(phase)}
                )
                catalog.insert_by_name(rows, self._name(target), load_id=load_id)
                return outcomes(decoded)

            file_outcomes = run_concurrently(
                files.sparkSession,
                *(partial(load_target, target) for target in self.targets),
            )
            record_outcomes(reduce(DataFrame.unionByName, file_outcomes), self.load_log)

    def _blank_leftovers(self, load_id: int) -> None:
        """Truncate partitions left by an interrupted load with the same ID in tables this load does not overwrite."""
        for target in GOLD_TARGETS:
            partition_path = f"{self.folder}/{target.table}/load_id={load_id}"
            if target not in self.targets and exists(self.spark, partition_path):
                write_layer(empty_table(self.spark, target.schema), partition_path)

    def _name(self, target: GoldTarget) -> str:
        return f"{self.namespace}.{target.table}"


def ingest_status(warehouse: Warehouse, staged_files: DataFrame) -> DataFrame:
    """Return each staged file's status from the load log, or ``pending`` or ``ignored`` if it has no entry."""
    default_status = when(isnull("table_name"), "ignored").otherwise("pending")
    return (
        staged_files.select("path", target_table("path").alias("table_name"))
        .join(
            warehouse.load_log.read().select("path", "status", "rows_loaded"),
            "path",
            "left",
        )
        .withColumn("status", coalesce("status", default_status))
    )


def validate_loads(warehouse: Warehouse, staged_files: DataFrame) -> DataFrame:
    """Reconcile each table's row count against freshly read staged file footers, and count duplicate rows by key."""
    source_counts = (
        inspect_files(ensure_parallelism(data_files(staged_files, warehouse.targets)))
        .groupBy("table_name")
        .agg(
            count("*").alias("data_files"),
            count("error").alias("unreadable_files"),
            F.sum("file_rows").alias("source_rows"),
        )
    )
    loaded_counts = (
        warehouse.table(target)
        .groupBy(*target.key)
        .count()
        .agg(
            lit(target.table).alias("table_name"),
            sum_or_zero("count").alias("loaded_rows"),
            sum_or_zero(col("count") - 1).alias("surplus_rows"),
        )
        for target in warehouse.targets
    )
    return (
        reduce(DataFrame.unionByName, loaded_counts)
        .join(source_counts, "table_name", "left")
        .fillna(0)
        .selectExpr(
            "table_name",
            "data_files",
            "unreadable_files",
            "source_rows",
            "loaded_rows",
            "source_rows = loaded_rows AS counts_match",
            "surplus_rows",
        )
    )
