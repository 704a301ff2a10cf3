"""Finding personal data by weak supervision, with built-in functions only.

Patterns propose candidates, and regex, gazetteer and context labelers vote on each. Expectation-maximisation
estimates from their agreement across the whole corpus how reliable each labeler is for each kind. The resulting soft
labels train a logistic span classifier, which also sees traits that no labeler votes on, and which decides.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    concat,
    exp,
    from_json,
    inline,
    lit,
    struct,
    transform,
    upper,
    zip_with,
)

from skyledger.llm import weak_supervision
from skyledger.llm.personal_labelers import KINDS, LABELERS, TRAITS, candidates
from skyledger.llm.spans import replace_spans
from skyledger.operators.execution import materialize_as_parquet


@dataclass(frozen=True)
class SpanModel:
    """By kind: each labeler's ``reliability``, and the classifier's ``weights`` for the votes, the traits and 1."""

    reliability: dict[str, dict[str, float]]
    weights: dict[str, list[float]]


def _fit_kind(
    votes: np.ndarray, traits: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    reliability = weak_supervision.estimate_reliability(votes, counts)
    labels = weak_supervision.posterior(votes, reliability)
    # The classifier also sees each candidate with one labeler silent, and so learns what else gives its label away.
    heard = np.vstack([np.ones(len(LABELERS)), 1 - np.eye(len(LABELERS))])
    shares = np.append(0.75, np.full(len(LABELERS), 0.25 / len(LABELERS)))
    features = np.vstack(
        [np.column_stack([votes * mask, traits, np.ones(len(votes))]) for mask in heard]
    )
    presumed = np.append(
        weak_supervision.log_odds(reliability), np.zeros(len(TRAITS) + 1)
    )
    labels = np.tile(labels, len(heard))
    counts = np.outer(shares, counts).ravel()
    return reliability, weak_supervision.fit_classifier(
        features, labels, counts, presumed
    )


def _fit_from_votes(voted: DataFrame) -> SpanModel:
    # At most one row for each kind and combination of votes and traits: 8 * 3^5 * 2^4.
    combinations = voted.groupBy("kind", "votes", "traits").count().collect()
    model = SpanModel({}, {})
    for kind in KINDS:
        rows = sorted(
            [*row.votes, *row.traits, row["count"]]
            for row in combinations
            if row.kind == kind
        )
        table = np.array(rows, float).reshape(-1, len(LABELERS) + len(TRAITS) + 1)
        reliability, weights = _fit_kind(
            table[:, : len(LABELERS)], table[:, len(LABELERS) : -1], table[:, -1]
        )
        model.reliability[kind] = dict(zip(LABELERS, reliability.tolist(), strict=True))
        model.weights[kind] = weights.tolist()
    return model


def _filter_accepted_spans(found: Column, model: SpanModel, min_score: float) -> Column:
    weights = from_json(
        lit(str([model.weights[kind] for kind in KINDS])), "array<array<double>>"
    )

    def scored(span: Column) -> Column:
        features = concat(span["votes"], span["traits"], array(lit(1)))
        terms = zip_with(
            features,
            weights[span["kind_order"]],
            lambda feature, weight: feature * weight,
        )
        score = 1 / (
            1 + exp(-aggregate(terms, lit(0.0), lambda total, term: total + term))
        )
        return struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "by_rule")),
            score.alias("score")
        )

    supported = F.filter(
        found, lambda span: span["by_rule"] | array_contains(span["votes"], 1)
    )
    return F.filter(
        transform(supported, scored),
        lambda span: span["by_rule"] | (span["score"] >= min_score),
    )


def fit_span_model(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Estimate the labelers' reliabilities and train the span classifier, on all candidates of all texts."""
    return _fit_from_votes(
        docs.select(inline(candidates(col(text_col).cast("string"))))
    )


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_score: float = 0.7,
) -> DataFrame:
    """The id of each row with the ``spans`` of personal data in its whole text, under a model fitted on these texts.

    A span has a ``kind``, ``start`` and ``end`` (code points from 0, the end exclusive), the classifier's ``score``
    and ``by_rule``. Spans are sorted by start, then kind, and those of different kinds may overlap. These are found
    by rule, whatever their score: e-mail addresses, IPv4 addresses, 12 to 19 digits that pass the Luhn check, and
    phone numbers with a plus and 9 to 15 digits. The classifier adds the candidates that some labeler supports and
    that score ``min_score`` or more: near misses of the rules, spelled-out addresses, national phone and identity
    numbers, IBANs, names and street addresses. Each text is read once and never shuffled.

    A null or empty text has no spans. Every row is returned and counted, also where its id is null or repeated.
    Other columns are ignored.
    """
    found = docs.select(
        col(id_col).alias("id"),
        candidates(col(text_col).cast("string")).alias("candidates"),
    )
    found = materialize_as_parquet(found)
    spans = _filter_accepted_spans(
        col("candidates"),
        _fit_from_votes(found.select(inline("candidates"))),
        min_score,
    )
    return found.select(col("id").alias(id_col), spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame, model: SpanModel, text_col: str = "text", min_score: float = 0.7
) -> DataFrame:
    """Replace each span of personal data with its kind, as in ``[EMAIL]``. A null text stays null; all else stays."""
    text = col(text_col).cast("string")
    spans = _filter_accepted_spans(candidates(text), model, min_score)
    return docs.withColumn(
        text_col,
        replace_spans(
            text, spans, lambda span: concat(lit("["), upper(span["kind"]), lit("]"))
        ),
    )
