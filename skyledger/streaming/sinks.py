"""Streaming sinks that write to tables with exactly-once semantics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from skyledger.schemas import flat_schema
from skyledger.sources.layers import read_layer, scratch_table, without_write_sort
from skyledger.sources.partitioned import PartitionedTable

_BATCH_ID_SCHEMA = flat_schema("batch_id bigint")


def _run_query(writer: DataStreamWriter, checkpoint: str, every: str | None) -> None:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.trigger(**trigger).start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_micro_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its ID. A restart may replay a batch."""
    _run_query(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        every,
    )


def append_stream(
    stream: DataFrame,
    path: str,
    partition_by: Sequence[str],
    every: str | None = None,
    sort: bool = True,
) -> DataFrame:
    """Append a stream to a partitioned table using Spark's transactional file sink, and return the table.

    ``sort`` can be disabled when rows arrive a few partitions at a time. It is ignored when ``every`` is set: a
    long-running query stays in the caller's session so it can be monitored and stopped, and uses that session's
    write settings.
    """
    output_stream = stream if sort or every else without_write_sort(stream)
    _run_query(
        output_stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        f"{path}_progress",
        every,
    )
    return read_layer(stream.sparkSession, path, stream.schema)


def upsert_stream(
    aggregates: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str],
    every: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation into a table and return the table. Only updated groups are written.

    Each row holds its group's full cumulative state, so replaying a batch is idempotent.
    """
    table = PartitionedTable(
        aggregates.sparkSession, path, aggregates.schema, partition_by
    )
    run_micro_batches(
        aggregates,
        lambda updates, _: table.upsert(updates, keys),
        f"{path}_progress",
        every,
    )
    return table.read()


def aggregate_stream_to_table(
    stream: DataFrame,
    path: str,
    combiners: Mapping[str, Callable[[str], Column]],
    partition_by: Sequence[str],
    every: str | None = None,
) -> DataFrame:
    """Aggregate a stream using the output table as state, for when key cardinality is too high for a state store.

    ``combiners`` maps each measure to an aggregate that can merge its own partial results, such as ``min`` or ``sum``.
    The other columns form the grouping key. Each row stores its latest ``batch_id`` to detect replayed batches.
    """
    table = PartitionedTable(
        stream.sparkSession,
        path,
        StructType([*stream.schema, *_BATCH_ID_SCHEMA]),
        partition_by,
    )
    keys = [name for name in stream.columns if name not in combiners]
    agg_exprs = [
        combine(name).alias(name)
        for name, combine in {**combiners, "batch_id": F.max}.items()
    ]

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*agg_exprs)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch_aggregates = aggregate_by_key(
            batch.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
        with scratch_table(table.spark, batch_aggregates) as updates:
            existing = table.read_partitions_of(updates)
            if existing.filter(col("batch_id") >= batch_id).isEmpty():
                table.replace_partitions(
                    aggregate_by_key(existing.unionByName(updates))
                )

    run_micro_batches(stream, merge_batch, f"{path}_progress", every)
    return table.read().drop("batch_id")
