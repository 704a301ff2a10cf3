"""I/O helpers for corpus tables, tokenizer files, and bucketed tables used in shuffle-free joins."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from skyledger.operators.execution import shuffle_partitions
from skyledger.sources.filesystem import qualify_path

# The vocabulary is shipped to every task, so its size must be capped.
MAX_TOKENIZER_BYTES = 64 * 1024 * 1024

# Each Python operator holds several copies of a batch across the JVM and the Python worker, and batches of text or
# token ids reach Spark's 64 MB default limit.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, one row per document: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, one row per vector: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def sanitize_utf8(text_col: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 with U+FFFD so that Python can decode it."""
    return make_valid_utf8(col(text_col).cast("string"))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid name collisions with an operator's own columns."""
    return docs.select(
        col(id_col).cast("long").alias("id"), sanitize_utf8(text_col).alias("text")
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 2 MB, unless a size is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file as bytes. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{file} is larger than the {MAX_TOKENIZER_BYTES} bytes that may be sent to each task."
        )
    return file.read_bytes()


def bucket_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at the session's maximum bucket count."""
    return min(
        shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark stores bucketing metadata only in its catalog. The table is external, so dropping it keeps the data files.
    """
    table_name = f"skyledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, key: str, num_buckets: int, **options: str
) -> None:
    """Write a DataFrame to a new directory as ``num_buckets`` buckets, hashed and sorted by ``key``."""
    with _temporary_table_name(df.sparkSession) as table_name:
        writer = df.write.bucketBy(num_buckets, key).sortBy(key)
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=qualify_path(df.sparkSession, path),
            **options,
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a table written by ``write_bucketed``. Joins and aggregations on ``key`` do not need to shuffle it."""
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)
