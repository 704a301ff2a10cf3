"""Queries that run each corpus operator on a full table in a data directory, replacing long outputs with hashes."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from skyledger.llm import bpe, neighbours, packing
from skyledger.llm.batches import Batches, offsets
from skyledger.llm.embedding_dedup import link_similar_vectors
from skyledger.llm.language import fit_language_model, identify_language
from skyledger.llm.line_dedup import drop_repeated_lines
from skyledger.llm.near_duplicates import near_duplicate_classes
from skyledger.llm.personal_data import find_personal_data
from skyledger.llm.secret_examples import generate_synthetic_findings
from skyledger.llm.secret_scan import (
    fit_secret_forest,
    redact_secrets,
    scan_for_secrets,
)
from skyledger.llm.tables import read_documents, read_embeddings
from skyledger.llm.token_counts import count_tokens

# Files in TOKENIZER_DIR.
BPE_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _ids_crc32(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"].flatten().to_numpy().astype("<i4", copy=False)
        bounds = offsets(batch["ids"].value_lengths().to_numpy())
        checksums = pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in pairwise(bounds)],
            pa.int64(),
        )
        yield batch.drop_columns("ids").append_column("ids_crc32", checksums)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )


def embedding_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Link embeddings within each label by cosine similarity, and keep one per connected component."""
    return link_similar_vectors(read_embeddings(spark, data_dir), threshold)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_step``."""
    embeddings = read_embeddings(spark, data_dir)
    index = neighbours.build_index(embeddings, k)
    return neighbours.search(
        index, embeddings.filter(col("vec_id") % query_step == 0), k
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = BPE_TOKENIZER
) -> DataFrame:
    """Encode and decode every document, and report its token count and hashes of its token ids and decoded text."""
    tokens = bpe.encode(read_documents(spark, data_dir), tokenizer).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(concat_ws(" ", col("ids").cast("array<string>")), 256),
        }
    )
    return (
        bpe.decode(tokens, tokenizer)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Count the tokens in every document using the pieces and scores from a SentencePiece model file."""
    return count_tokens(read_documents(spark, data_dir), model)


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = BPE_TOKENIZER,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Pack all documents into training sequences, and report each piece's position and a checksum of its token ids."""
    pieces = packing.split_into_pieces(
        bpe.encode(read_documents(spark, data_dir), tokenizer), capacity, end_id
    )
    checksums = pieces.mapInArrow(
        _ids_crc32, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )
    return packing.pack_pieces(checksums, capacity)


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster exact and near-duplicate documents, and keep the lowest id in each cluster."""
    return near_duplicate_classes(read_documents(spark, data_dir), threshold=threshold)


def secret_findings(
    spark: SparkSession, data_dir: str, findings: str | None = None
) -> DataFrame:
    """Report the secret spans in each document and a hash of its redacted text.

    ``findings`` is the path to a Parquet table of reviewed findings to add to the synthetic training set.
    """
    training_df = generate_synthetic_findings(spark)
    if findings:
        training_df = training_df.unionByName(
            spark.read.parquet(findings).select(*training_df.columns)
        )
    scanned_df = scan_for_secrets(
        read_documents(spark, data_dir), fit_secret_forest(training_df)
    )
    secrets = F.filter("candidates", lambda candidate: candidate["is_secret"])
    return redact_secrets(scanned_df).select(
        "doc_id",
        size("candidates").cast("long").alias("n_candidates"),
        size(secrets).cast("long").alias("n_secrets"),
        _format_spans(secrets, "start", "end").alias("spans"),
        sha2(coalesce("text", lit("")), 256).alias("redacted_sha256"),
    )


def repeated_line_removal(
    spark: SparkSession, data_dir: str, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Drop long lines shared by many documents; report each document's line counts and a hash of its remaining text."""
    cleaned_df = drop_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text"),
        min_length,
        min_documents,
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a hash of the rule-based matches."""
    pii_df = find_personal_data(read_documents(spark, data_dir))
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *map(count_rule_spans, ("email", "ip", "card", "phone")),
        sha2(_format_spans(rule_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def language_predictions(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Predict the language of every document, training on all folds except the one flagged ``held_out``."""
    held_out = crc32(col("doc_id").cast("string")) % folds == 0
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )
