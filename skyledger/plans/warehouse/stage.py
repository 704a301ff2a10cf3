"""Pre-load inspection of staged files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    count,
    explode,
    length,
    md5,
    min_by,
    nullif,
    sha2,
    split,
    struct,
)

from skyledger.functions.file_names import top_folder
from skyledger.functions.labels import lookup_label
from skyledger.operators.execution import (
    broadcast_if_small,
    materialize,
    ensure_parallelism,
)
from skyledger.schemas import GOLD_TARGETS
from skyledger.sources.staged_parquet import data_files, inspect_files
from skyledger.sources.tables import read_table


def stage_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged files with their size, checksum, arrival time and, for duplicates, the original file's path.

    File contents are read once and never shuffled. Duplicates are detected by SHA-256 because MD5 can collide.
    """
    files = materialize(
        read_table(spark, data_dir, "staged_files").select(
            "path",
            top_folder("path").alias("folder"),
            length("content").cast("bigint").alias("size_bytes"),
            md5("content").alias("md5"),
            "arrived_at",
            sha2("content", 256).alias("digest"),
        )
    )
    originals = (
        files.groupBy("digest")
        .agg(
            min_by("path", struct("arrived_at", "path")).alias("original"),
            count("*").alias("files"),
        )
        .filter("files > 1")
    )
    return files.join(broadcast_if_small(originals), "digest", "left").select(
        "path",
        "folder",
        "size_bytes",
        "md5",
        "arrived_at",
        nullif("original", "path").alias("copy_of"),
    )


def stage_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per file: columns that a load by name would leave null (``missing``) or drop (``extra``)."""
    columns_by_table = {
        target.table: ",".join(target.schema.names) for target in GOLD_TARGETS
    }
    return (
        inspect_files(
            ensure_parallelism(data_files(read_table(spark, data_dir, "staged_files")))
        )
        .withColumn(
            "expected", split(lookup_label("table_name", columns_by_table), ",")
        )
        .withColumn("missing", array_except("expected", "file_columns"))
        .withColumn("extra", array_except("file_columns", "expected"))
        .unpivot(["path", "table_name"], ["missing", "extra"], "issue", "columns")
        .select("path", explode("columns").alias("column_name"), "table_name", "issue")
    )
