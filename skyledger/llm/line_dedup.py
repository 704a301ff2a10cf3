"""Boilerplate line removal using an LSM-style index of sorted runs of line hashes. Uses only built-in functions.

Documents arrive in batches. Each batch is anti-joined against the existing runs with a sort-merge join, and the
remaining entries are written as a new run. Runs are bucketed and sorted by hash, so joins never shuffle them. When a
level reaches ``fan_in`` runs, they are compacted into one run at the next level, keeping the run count logarithmic.
"""

import re
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from skyledger.llm.spans import let
from skyledger.llm.tables import bucket_count, read_bucketed, write_bucketed
from skyledger.operators.execution import (
    broadcast_if_small,
    collect_metrics,
    materialize_as_parquet,
)
from skyledger.session import new_temp_path
from skyledger.sources.filesystem import SUCCESS_MARKER, list_folder, exists

# Each index entry holds a line hash, the number of documents counted for it and the maximum id among them.
_INDEX_SCHEMA = "line_hash binary, documents long, keeper long"

_RUN_NAME_PATTERN = re.compile(
    r"batches-(\d+)-to-(\d+)-level-(\d+)-buckets-(\d+)-[0-9a-f]+"
)

_WHITESPACE = " \t\n\v\f\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Run(NamedTuple):
    """A persisted table of index entries covering batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    buckets: int
    path: str


def _split_lines(text: Column) -> Column:
    return split(coalesce(text.cast("string"), lit("")), "\n")


def line_key(line: Column) -> Column:
    """Normalise a line by trimming ASCII whitespace and lower-casing only A to Z."""
    is_ascii = octet_length(line) == length(line)
    lowered = when(is_ascii, lower(line)).otherwise(
        translate(line, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return btrim(lowered, lit(_WHITESPACE))


def _merge_runs(entries: DataFrame, others: DataFrame) -> DataFrame:
    """Combine the entries of two runs with a sort-merge join.

    Do not replace this with a union and groupBy: Spark 4.1 treats a union of bucketed scans as bucketed, which splits
    the groups.
    """
    others = others.toDF("line_hash", "more_documents", "other_keeper").hint("merge")
    return entries.join(others, "line_hash", "full").selectExpr(
        "line_hash",
        "coalesce(documents, 0) + coalesce(more_documents, 0) AS documents",
        "greatest(keeper, other_keeper) AS keeper",
    )


class LineIndex:
    """An index of repeated lines and the document that retains each one, persisted in ``folder``.

    A line is repeated if its key has at least ``min_length`` code points and occurs in at least ``min_documents``
    documents. The document with the maximum id (the ``keeper``) retains it. The index can be reopened with the same
    settings. A run becomes visible only once fully written, so an interrupted job leaves the index unchanged. Runs
    superseded by compaction are no longer read and can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = 40,
        min_documents: int = 5,
    ):
        self._spark = spark
        self._min_length = min_length
        self._min_documents = min_documents
        self._folder = f"{folder}/length-{min_length}-documents-{min_documents}"

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        matches = filter(
            None,
            map(_RUN_NAME_PATTERN.fullmatch, list_folder(self._spark, self._folder)),
        )
        stored = [
            Run(*map(int, match.groups()), f"{self._folder}/{match[0]}")
            for match in matches
        ]
        active = []
        for run in sorted(stored, key=lambda run: (run.first, -run.last)):
            if (not active or run.first > active[-1].last) and exists(
                self._spark, f"{run.path}/{SUCCESS_MARKER}"
            ):
                active.append(run)
        return active

    def _read(self, run: Run) -> DataFrame:
        return read_bucketed(
            self._spark, run.path, _INDEX_SCHEMA, "line_hash", run.buckets
        )

    def _write(self, entries: DataFrame, first: int, last: int, level: int) -> Run:
        num_buckets = bucket_count(self._spark)
        path = f"{self._folder}/batches-{first}-to-{last}-level-{level}-buckets-{num_buckets}-{uuid.uuid4().hex}"
        write_bucketed(entries, path, "line_hash", num_buckets)
        return Run(first, last, level, num_buckets, path)

    def hashed_lines(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``id``, ``text_hash``, ``line_no`` and a 128-bit ``line_hash`` for lines meeting ``min_length``."""
        texts = docs.select(
            col(id_col).cast("long").alias("id"), col(text_col).alias("text")
        )
        keys = posexplode(transform(_split_lines(col("text")), line_key)).alias(
            "line_no", "key"
        )
        lines = texts.withColumn("text_hash", xxhash64("text")).select(
            "id", "text_hash", keys
        )
        long_lines = lines.filter(length("key") >= self._min_length)
        return long_lines.withColumn("line_hash", unhex(md5("key"))).drop("key")

    def add(self, batch_id: int, lines: DataFrame, fan_in: int = 3) -> None:
        """Index the ``hashed_lines`` of a batch. Its documents must not appear in any earlier batch.

        Batch ids must be increasing. An id that is already covered is skipped, so retries are idempotent.
        """
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            entries = lines.filter("id IS NOT NULL").groupBy("line_hash")
            entries = entries.agg(
                count_distinct("id").alias("documents"), F.max("id").alias("keeper")
            )
            # A line that a run already records as repeated needs no new entry unless its keeper changes.
            for run in runs:
                repeated = self._read(run).filter(
                    col("documents") >= self._min_documents
                )
                repeated = repeated.selectExpr(
                    "line_hash AS settled_hash", "keeper AS settled_keeper"
                ).hint("merge")
                entries = entries.join(
                    repeated,
                    expr("line_hash = settled_hash AND keeper <= settled_keeper"),
                    "anti",
                )
            runs.append(self._write(entries, batch_id, batch_id, 0))
        while len(runs) >= fan_in > 1 and runs[-fan_in].level == runs[-1].level:
            to_compact = runs[-fan_in:]
            merged = reduce(_merge_runs, map(self._read, to_compact))
            runs[-fan_in:] = [
                self._write(
                    merged,
                    to_compact[0].first,
                    to_compact[-1].last,
                    to_compact[0].level + 1,
                )
            ]

    def repeated(self) -> DataFrame:
        """Return the ``line_hash`` and ``keeper`` of every repeated line in the batches indexed so far."""
        empty_df = self._spark.range(0).selectExpr(
            "X'' AS line_hash", "id AS documents", "id AS keeper"
        )
        entries = reduce(
            _merge_runs,
            [self._read(run) for run in reversed(self.runs())] or [empty_df],
        )
        return entries.filter(col("documents") >= self._min_documents).drop("documents")

    def clean(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        lines: DataFrame | None = None,
    ) -> DataFrame:
        """Drop each repeated line from all documents except its keeper. Pass ``lines`` to reuse precomputed hashes."""
        lines = self.hashed_lines(docs, id_col, text_col) if lines is None else lines
        lines_to_drop = (
            lines.join(broadcast_if_small(self.repeated()), "line_hash")
            .filter("id IS DISTINCT FROM keeper")
            .groupBy("id", "text_hash")
            .agg(collect_set("line_no").alias("dropped"))
        )
        text = col("doc")[text_col]
        dropped = coalesce("dropped", array())
        join_cond = col("doc")[id_col].cast("long").eqNullSafe(col("id")) & (
            xxhash64(text) == col("text_hash")
        )

        def rebuild_text(all_lines: Column) -> Column:
            line_numbers = array_except(sequence(lit(0), size(all_lines) - 1), dropped)
            return array_join(
                transform(line_numbers, lambda line_no: all_lines[line_no]), "\n"
            )

        cleaned = when(
            size(dropped) > 0, let(_split_lines(text), rebuild_text)
        ).otherwise(coalesce(text, lit("")))
        docs = docs.drop("n_lines", "n_dropped")
        joined = docs.select(struct("*").alias("doc")).join(
            broadcast_if_small(lines_to_drop), join_cond, "left"
        )
        return joined.select(
            *(
                (cleaned if name == text_col else col("doc")[name]).alias(name)
                for name in docs.columns
            ),
            size(_split_lines(text)).cast("long").alias("n_lines"),
            size(dropped).cast("long").alias("n_dropped"),
        )


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    batches: int = 4,
) -> DataFrame:
    """Deduplicate lines shared by many documents, adding ``n_lines`` (the original count) and ``n_dropped``.

    Texts are split on line feeds. A line whose ``line_key`` has at least ``min_length`` code points and occurs in at
    least ``min_documents`` documents is removed from all of them except the one with the maximum id. Other lines are
    unchanged. The corpus is added to a new ``LineIndex`` in ``batches`` of descending ids, so that each line's keeper
    is indexed first. The number of batches does not affect the result.

    A null or empty text counts as one empty line and is returned as an empty string. Rows with the same id count as
    one document. A row with a null id is not counted and retains no repeated lines. All rows and columns are
    preserved, except that existing columns with the two output names are overwritten.
    """
    index = LineIndex(
        docs.sparkSession, new_temp_path(docs.sparkSession), min_length, min_documents
    )
    lines = materialize_as_parquet(index.hashed_lines(docs, id_col, text_col))
    id_range = collect_metrics(lines, least=F.min("id"), largest=F.max("id"))
    if id_range["least"] is not None:
        step = (id_range["largest"] - id_range["least"]) // batches + 1
        for batch_id, max_id in enumerate(
            range(id_range["largest"], id_range["least"] - 1, -step)
        ):
            index.add(
                batch_id,
                lines.filter(
                    col("id").between(max(max_id - step + 1, id_range["least"]), max_id)
                ),
            )
    return index.clean(docs, id_col, text_col, lines)
