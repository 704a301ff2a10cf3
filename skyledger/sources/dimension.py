"""Storage for the airline slowly changing dimension (SCD Type 2)."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.operators import scd2
from skyledger.operators.execution import materialize
from skyledger.schemas import AIRLINE_DIMENSION
from skyledger.sources import catalog
from skyledger.sources.ledger import CommitLog

_TABLE_NAME = "airline_dimension"


class AirlineDimension:
    """The SCD2 dimension stored at ``folder/airline_dimension`` and its catalog table of the same name.

    Each snapshot is written alongside the previous one and becomes current only after the write completes.
    """

    def __init__(self, spark: SparkSession, folder: str, namespace: str | None = None):
        self._spark = spark
        self._folder = folder
        self._namespace = namespace or catalog.namespace_for(folder)
        self._states = CommitLog(spark, f"{folder}/{_TABLE_NAME}", AIRLINE_DIMENSION)

    def exists(self) -> bool:
        """Return whether at least one snapshot has been committed."""
        return bool(self._states.steps())

    def read(self) -> DataFrame:
        """Return the current and historical versions of all airlines."""
        return self._states.latest()

    def create(self, staging_df: DataFrame, run_date: dt.date) -> DataFrame:
        """Return the dimension, initializing it with one version per staged airline if it does not exist."""
        return (
            self.read()
            if self.exists()
            else self._store(scd2.scd2_initial(staging_df, run_date))
        )

    def merge(
        self,
        staging_df: DataFrame,
        run_date: dt.date,
        null_safe: bool,
        base_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply an SCD2 merge that expires the versions of renamed airlines and inserts new versions.

        The merge target is ``base_df`` if given, otherwise the stored dimension.
        """
        target_df = self.read() if base_df is None else base_df
        merged_df = scd2.scd2_apply(
            target_df,
            materialize(staging_df),
            "airline_code",
            ["airline_name"],
            run_date,
            null_safe,
        )
        return self._store(merged_df)

    def catch_up(self, staging_df: DataFrame, run_date: dt.date) -> DataFrame:
        """Create or merge into the dimension, leaving it unchanged if any version starts after ``run_date``."""
        if self.exists() and self.read().filter(col(scd2.START) > run_date).isEmpty():
            return self.merge(staging_df, run_date, null_safe=True)
        return self.create(staging_df, run_date)

    def _store(self, snapshot_df: DataFrame) -> DataFrame:
        committed_df = self._states.append(snapshot_df)
        catalog.create_tables(
            self._spark, self._namespace, self._folder, {_TABLE_NAME: AIRLINE_DIMENSION}
        )
        catalog.relocate_table(
            self._spark,
            f"{self._namespace}.{_TABLE_NAME}",
            self._states.latest_folder(),
        )
        return committed_df
