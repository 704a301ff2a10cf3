"""Five-stage pipeline that turns raw documents into packed training sequences using ``skyledger.llm``.

Each stage consumes the full output of the previous one. All stages except the last return the ``documents`` columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from skyledger.llm import bpe, packing
from skyledger.llm.language import UNDETERMINED, fit_language_model, identify_language
from skyledger.llm.line_dedup import drop_repeated_lines
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.queries import BPE_TOKENIZER
from skyledger.llm.secret_examples import generate_synthetic_findings
from skyledger.llm.secret_scan import (
    fit_secret_forest,
    redact_secrets,
    scan_for_secrets,
)
from skyledger.llm.tables import read_documents
from skyledger.operators.execution import materialize_as_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` after a stage that may have modified the text."""
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous between two labelled languages.

    If no document is labelled, there are no languages to classify, so every text containing a letter is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    if model.languages == [UNDETERMINED]:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return (
        identify_language(docs, model).filter("NOT ambiguous").select(*DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by at least five documents. No document is dropped; null text becomes empty."""
    return _refresh_char_counts(drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS)))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates. Texts without words form one cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with ``[SECRET]``. No document is dropped, and those without secrets are unchanged."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    return _refresh_char_counts(
        redact_secrets(scan_for_secrets(docs.select(*DOCUMENT_COLUMNS), forest))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, ``sequence_id`` and ``offset`` in that sequence.

    Null or empty text yields one chunk containing only the end-of-document token. Use
    ``packing.assemble_sequences`` to get one row per sequence.
    """
    chunks = packing.split_into_pieces(
        bpe.encode(docs, BPE_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack_pieces(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_copy),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
