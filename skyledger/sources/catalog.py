"""Manage tables and views in the Spark catalog."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources.filesystem import list_folder, make_folder, qualify_path


def _sql_string_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def namespace_for(folder: str) -> str:
    """Derive a namespace name from ``folder`` so that multiple warehouses can share a session."""
    return f"flight_warehouse_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


def create_tables(
    spark: SparkSession,
    namespace: str,
    folder: str,
    schemas: Mapping[str, StructType],
    by: Sequence[str] = (),
) -> None:
    """Create a namespace and its external tables in ``folder`` if they do not exist. Existing data is preserved."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_sql_string_literal(qualify_path(spark, folder))}"
    )
    partition_clause = f"PARTITIONED BY ({', '.join(by)})" if by else ""
    for name, schema in schemas.items():
        table = f"{namespace}.{name}"
        location = qualify_path(spark, f"{folder}/{name}")
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        )
        make_folder(spark, location)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet {partition_clause} LOCATION {_sql_string_literal(location)}"
        )
        if by and list_folder(spark, location):
            spark.catalog.recoverPartitions(table)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to ``schema`` by case-insensitive name, filling missing columns with null and dropping extras."""
    source_cols = {name.lower(): f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({source_cols.get(field.name.lower(), 'NULL')} AS {field.dataType.simpleString()}) {field.name}"
            for field in schema
        )
    )


def insert_by_name(df: DataFrame, table: str, **partition: int) -> None:
    """Append rows to a table by column name, or overwrite ``partition`` if one is given."""
    spark = df.sparkSession
    conformed_df = conform_to_schema(
        df,
        StructType(
            [
                field
                for field in spark.table(table).schema
                if field.name not in partition
            ]
        ),
    )
    partition_spec = ", ".join(f"{name} = {value}" for name, value in partition.items())
    insert_clause = (
        f"OVERWRITE {table} PARTITION ({partition_spec})"
        if partition
        else f"INTO {table}"
    )
    spark.sql(
        f"INSERT {insert_clause} SELECT /*+ REBALANCE */ * FROM {{rows}}",
        rows=conformed_df,
    )


def load_by_name(
    spark: SparkSession,
    path: str,
    table: str,
    schema: StructType | None = None,
    **partition: int,
) -> None:
    """Load a directory of Parquet files with a common schema into a table using ``insert_by_name``."""
    insert_by_name(spark.read.load(path, "parquet", schema), table, **partition)


def relocate_table(spark: SparkSession, table: str, path: str) -> None:
    """Set a table's location to ``path`` without moving any data."""
    spark.sql(
        f"ALTER TABLE {table} SET LOCATION {_sql_string_literal(qualify_path(spark, path))}"
    )


def create_table_as(df: DataFrame, table: str, path: str) -> DataFrame:
    """Create or replace a table at ``path`` from a DataFrame and return the table."""
    df.write.saveAsTable(
        table, "parquet", "overwrite", path=qualify_path(df.sparkSession, path)
    )
    return df.sparkSession.table(table)


def register_view(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Register a DataFrame as a temporary view, optionally cache it, and return the view."""
    df.createOrReplaceTempView(name)
    if cache:
        df.sparkSession.catalog.cacheTable(name)
    return df.sparkSession.table(name)
