"""Secret detection in text: a broad regex extracts candidates, and a random forest filters out false positives.

The forest is trained with Spark ML on labelled findings and then compiled to one SQL expression, so a scan is a
single pass of built-in functions without a shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    expr,
    greatest,
    lit,
    regexp_count,
    regexp_replace,
    transform,
    xxhash64,
    zip_with,
)

from skyledger.llm.spans import any_word_pattern, find_match_spans, replace_spans
from skyledger.operators.execution import materialize

REDACTED = "[SECRET]"

# Common words in English and source code. They make up identifiers and placeholders, but not random keys.
DICTIONARY = """
    access account admin and api app application auth base buffer build cache change check class client code config
    connection content context create data database default delete demo description dummy element enter env error event
    example factory fake field file first for format from function get handler header here host http image index info
    input insert internal item key language last list load local log login main manager message method model module name
    new none not null number object option output page param pass password path placeholder private process production
    property provider public query read replace request resource response result sample secret server service session
    set setting source start state status store string system table template test text the this time token type update
    url user util value version view with word write your
"""

# Matches a private key block, a value after = or :, or a run of 16 or more key characters that is not a plain word.
_CANDIDATE_PATTERN = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
    r"|(?<![\w+/-])(?:"
    r"""(?<=[=:] ?["']?)(?!//)[^\s"',;]{6,}+"""
    r"|(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]++(?:\.[\w+/-]++)*+={0,2})"
)

# Key prefixes used by well-known providers.
_PROVIDER_PREFIX_PATTERN = r"^(?:AKIA|ASIA|gh[opsur]_|github_pat_|glpat-|[sr]k_live_|sk-|hf_|npm_|xox[abpr]-|AIza|eyJ|SG\.|-----BEGIN)"

# Context keywords that indicate a credential, a non-sensitive identifier or a placeholder.
_CREDENTIAL_WORDS = (
    "passw(?:or)?d|passphrase|pwd|secret|token|key|credentials?|bearer|authorization"
)
_IDENTIFIER_WORDS = r"sha\d*|md5|hash|checksum|digest|commit|revision|etag|integrity|base64|uuid|(?<![a-z])id"
_PLACEHOLDER_WORDS = "example sample dummy fake placeholder"

# Character-class transitions counted as features. They are frequent in keys and rare in words.
_TRANSITIONS = (
    r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    r"[a-z](?=[A-Z])",
    r"[A-Za-z0-9](?=[^A-Za-z0-9])",
    r"(?i)[b-df-hj-np-tv-z](?=[aeiou])",
    r"(.)(?=\1)",
)


@dataclass(frozen=True)
class SecretForest:
    """A fitted forest. Each tree is an SQL expression over ``candidate.features`` returning 1 for a secret, else 0."""

    trees: tuple[str, ...]


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build a candidate's feature array: length, transitions, dictionary coverage, path and context keywords."""
    value, before, after, path = (
        coalesce(col.cast("string"), lit("")) for col in (value, before, after, path)
    )
    length = greatest(F.length(value), lit(1))
    dictionary_pattern = "(?i)" + "|".join(
        sorted(DICTIONARY.split(), key=len, reverse=True)
    )
    feature_cols = [
        length,
        *(
            regexp_count(value, lit(pattern)) / length
            for pattern in (*_TRANSITIONS, "[0-9]", "[A-Z]")
        ),
        1 - F.length(regexp_replace(value, dictionary_pattern, "")) / length,
        value.rlike("^[0-9A-Fa-f-]+$"),
        value.rlike(_PROVIDER_PREFIX_PATTERN),
        value.rlike(r"^[$<{]"),
        path.rlike(any_word_pattern("tests? specs? fixtures? docs? examples?")),
        path.rlike(any_word_pattern("config settings env secrets? credentials")),
        path.rlike(any_word_pattern("lock sum min vendor")),
        before.rlike(rf"(?i)(?:{_CREDENTIAL_WORDS})(?: is)?\W{{1,5}}$|://[^/\s:]+:$"),
        before.rlike(rf"(?i)(?:{_IDENTIFIER_WORDS})(?: is)?\W{{1,5}}$"),
        before.rlike(r"""[=:] ?["']?$"""),
        concat_ws(" ", before, after).rlike(f"(?i){_CREDENTIAL_WORDS}"),
        concat_ws(" ", before, after).rlike(any_word_pattern(_PLACEHOLDER_WORDS)),
    ]
    return array(*(col.cast("double") for col in feature_cols))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Recursively convert the next node of a Spark ML tree debug string to an SQL expression."""
    line = next(lines)
    if leaf := re.search(r"Predict: (\S+)", line):
        return f"{leaf[1]}D"
    feature, threshold = re.search(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"IF(candidate.features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"


def fit_secret_forest(
    findings: DataFrame,
    num_trees: int = 21,
    max_depth: int = 9,
    max_findings: int = 50_000,
) -> SecretForest:
    """Fit a forest on at most ``max_findings`` findings with ``value``, ``before``, ``after``, ``path``, ``is_secret``.

    Reviewed scan candidates can be used as findings. Unlabelled rows are ignored, null strings are treated as empty,
    and duplicates are dropped. If there are no labelled rows, the forest classifies every candidate as a secret.
    """
    input_cols = ["value", "before", "after", "path"]
    labelled_df = (
        findings.select(*input_cols, "is_secret")
        .filter("is_secret IS NOT NULL")
        .distinct()
    )
    sample_df = labelled_df.orderBy(xxhash64(*labelled_df.columns)).limit(max_findings)
    training_df = materialize(
        sample_df.select(
            array_to_vector(features(*map(F.col, input_cols))).alias("features"),
            F.col("is_secret").cast("double").alias("label"),
        )
    )
    if training_df.isEmpty():
        return SecretForest(("1D",))
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=0
    )
    tree_dumps = (
        tree.toDebugString.splitlines()[1:]
        for tree in classifier.fit(training_df).trees
    )
    return SecretForest(tuple(_tree_to_sql(iter(lines)) for lines in tree_dumps))


def scan_for_secrets(
    docs: DataFrame,
    forest: SecretForest,
    text_col: str = "text",
    path_col: str | None = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``candidates`` column listing every potential credential in the full text, in order, with its prediction.

    Each has ``start`` and ``end`` in code points, its ``value``, the context ``before`` and ``after`` it, a ``score``
    (the fraction of trees that classify it as a secret) and ``is_secret`` (the score is at least ``min_score``).
    ``path_col`` names the column holding the text's source path.

    Null or empty text has no candidates, and a null path is treated as empty. Rows are scored independently, so ids,
    ties and duplicates have no effect. All rows and columns are preserved, except that an existing ``candidates``
    column is overwritten.
    """
    path = F.col(path_col) if path_col else lit("")

    def add_features(span: Column) -> Column:
        return span.withField(
            "features", features(span["value"], span["before"], span["after"], path)
        )

    def add_prediction(span: Column, score: Column) -> Column:
        return (
            span.dropFields("features")
            .withField("score", score)
            .withField("is_secret", score >= min_score)
        )

    docs = docs.withColumn(
        "candidates",
        transform(
            find_match_spans(F.col(text_col).cast("string"), _CANDIDATE_PATTERN),
            add_features,
        ),
    )
    scores = expr(
        f"transform(candidates, candidate -> ({' + '.join(forest.trees)}) / {len(forest.trees)})"
    )
    return docs.withColumn("candidates", zip_with("candidates", scores, add_prediction))


def redact_secrets(scanned_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the secrets found by ``scan_for_secrets`` with ``[SECRET]``. Null text stays null."""
    secrets = F.filter("candidates", lambda candidate: candidate["is_secret"])
    return scanned_df.withColumn(
        text_col, replace_spans(F.col(text_col), secrets, lambda _: lit(REDACTED))
    )
