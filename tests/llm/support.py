"""Small synthetic corpora for testing the corpus operators."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

# Column names used by the operators, which could collide with input columns.
CLASHING_COLUMNS = """
    id ids block shard row tag size node score spans candidates content component group slice low high list point count
    doc dropped text_hash line_no line_hash keeper n_lines n_dropped n_tokens n_links kept class_id lang_pred ambiguous
    rank query_id sequence_id offset vector payload turn luck
""".split()

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "one",
    "  leading and trailing  ",
    "It's THEY'RE we'll 'tis  12,345.6",
    "café ́x ΟΔΟΣ ΟΔΟΣ. İstanbul ǅ ß",
    "no break  em \u0085 next　\nideo\x1c sep\x0b\x0c x\x00y",
    "日本語のテキスト 🙂🙂 𝔘𝔘 привет, мир",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s> <unk> <0x41> ▁ a▁b",
    "x" * 5000,
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a ``documents`` DataFrame from ``texts``, with sequential IDs from 0 unless ``ids`` is given."""
    texts = list(texts)
    return spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(
                    range(len(texts)) if ids is None else ids, pa.int64()
                ),
                "text": pa.array(texts, pa.string()),
                "lang": pa.nulls(len(texts), pa.string()),
                "source": pa.nulls(len(texts), pa.string()),
                "n_chars": pa.nulls(len(texts), pa.int64()),
            }
        )
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create an ``embeddings`` DataFrame from (ID, vector, label) tuples."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each missing name in ``CLASHING_COLUMNS`` to test for name collisions."""
    return df.withColumns(
        {name: lit("other") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def least_reachable(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node_id: {node_id} for node_id in node_ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(members) for node_id, members in components.items()}
