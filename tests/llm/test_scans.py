"""Tests for secret and PII detection and redaction. All credentials, people and numbers are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from skyledger.llm import queries, weak_supervision
from skyledger.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from skyledger.llm.secret_examples import generate_synthetic_findings
from skyledger.llm.secret_scan import (
    fit_secret_forest,
    redact_secrets,
    scan_for_secrets,
)
from skyledger.llm.spans import find_match_spans, replace_spans
from skyledger.llm.tables import read_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    sample_dir,
    read_sample_rows,
    to_sorted_tuples,
)

# Synthetic inputs that cause quadratic runtime or a stack overflow with a naive regex.
LONG_RUNS = [
    "a" * 300_000 + "@",
    "1" * 300_000,
    "1 " * 150_000,
    "a@b" + ".c" * 100_000,
    "+1" + " " * 300_000,
]

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 9 <= len(digits) <= 15,
    ),
}


def spans_by_rule(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def redact_texts(spark, forest, texts: list) -> list:
    redacted_df = redact_secrets(scan_for_secrets(documents(spark, texts), forest))
    return [text for _, text in to_sorted_tuples(redacted_df.select("doc_id", "text"))]


def test_finds_and_replaces_spans_in_texts_with_many_matches(spark):
    texts = [*EDGE_CASE_TEXTS, "🙂é 12 " * 20_000, "1", "1 " * 256]
    spans_df = documents(spark, texts).select(
        "doc_id", "text", find_match_spans(col("text"), "[0-9]+").alias("found")
    )
    replaced_col = replace_spans(col("text"), col("found"), lambda _: lit("#"))
    expected = [
        (
            doc_id,
            [match.start() for match in re.finditer("[0-9]+", text or "")],
            text and re.sub("[0-9]+", "#", text),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(spans_df.select("doc_id", "found.start", replaced_col), expected)


def test_redacts_unseen_secrets_without_false_positives(spark, forest):
    rng, secrets, non_secrets = random.Random(0), [], []

    def generate_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    for _ in range(25):
        alnum = generate_string(string.ascii_letters + string.digits, 36)
        hexadecimal = generate_string("0123456789abcdef", 40)
        secrets += [
            (
                "so {} went out",
                "AKIA" + generate_string(string.ascii_uppercase + string.digits, 16),
            ),
            (
                "or {} without digits",
                "AKIA" + generate_string(string.ascii_uppercase, 16),
            ),
            ("git clone with {} today", "ghp_" + alnum),
            ("SMTP_PASSWORD={}\nPORT=25", alnum[:14]),
            ("then password={} and more", hexadecimal[:18]),
            ('{{"session_token": "{}"}}', hexadecimal),
            ("aws_secret_access_key = {}", alnum + "a/+Z"),
            (
                "key:\n{}\n",
                f"-----BEGIN RSA PRIVATE KEY-----\n{alnum}\n{alnum[::-1]}\n-----END RSA PRIVATE KEY-----",
            ),
        ]
        non_secrets += [
            f"merged as commit {hexadecimal}.",
            f"sha1={hexadecimal}",
            f"pay {generate_string(string.digits, 16)} now",
        ]
    non_secrets += [
        'password = "your_password_here"',
        "api_key=xxxxxxxxxxxxxxxxxxxxxxxx",
        "token: ${ACCESS_TOKEN}",
        "call getDefaultConnectionFactory once",
        "see https://example.org/docs/getting-started/install for internationalization",
        "Note: something happened",
    ]
    actual = redact_texts(
        spark,
        forest,
        [template.format(value) for template, value in secrets] + non_secrets,
    )
    expected = [template.format("[SECRET]") for template, _ in secrets] + non_secrets
    assert [pair for pair in zip(actual, expected) if pair[0] != pair[1]] == []


def test_forest_learns_path_feature_from_labelled_findings(spark):
    labels_by_path = {"config": True, "tests": False}
    rows = [
        (f"Zq{n}x8Lw3Rt6Yp1Kd9", "", None, *path_label)
        for n in range(40)
        for path_label in labels_by_path.items()
    ]
    forest = fit_secret_forest(
        spark.createDataFrame([*rows, (None, None, None, None, None)], FINDINGS_SCHEMA)
    )
    docs_df = documents(spark, 2 * ["Zq7x8Lw3Rt6Yp1Kd9"]).withColumn(
        "source", expr("IF(doc_id = 0, 'config', 'tests')")
    )
    scanned_df = scan_for_secrets(docs_df, forest)
    assert to_sorted_tuples(scanned_df.select("doc_id", "candidates.is_secret")) == [
        (0, [True]),
        (1, [False]),
    ]


def test_empty_training_set_flags_every_candidate_as_secret(spark):
    forest = fit_secret_forest(spark.createDataFrame([], FINDINGS_SCHEMA))
    assert redact_texts(spark, forest, ["name: something"]) == ["name: [SECRET]"]


def test_detects_all_sample_secrets_without_false_positives(spark, sample):
    expected = []
    for row in read_sample_rows(sample, "documents"):
        matches = list(re.finditer(r'(?i)(?<=token = ")\w+', row["text"]))
        redacted_text = re.sub(r'(?i)(?<=token = ")\w+', "[SECRET]", row["text"])
        spans = ",".join(f"{match.start()}:{match.end()}" for match in matches)
        expected.append(
            (
                row["doc_id"],
                len(matches),
                spans,
                hashlib.sha256(redacted_text.encode()).hexdigest(),
            )
        )
    assert any(count for _, count, _, _ in expected)
    assert_same_rows(
        queries.secret_findings(spark, sample).drop("n_candidates"), expected
    )


def test_secret_scan_preserves_edge_case_rows(spark, forest):
    docs_df = with_clashing_columns(
        documents(
            spark,
            EDGE_CASE_TEXTS + LONG_RUNS,
            [None] * len(EDGE_CASE_TEXTS + LONG_RUNS),
        )
    )
    redacted_df = redact_secrets(scan_for_secrets(docs_df, forest))
    assert not re.search("Python|Exchange", get_physical_plan(redacted_df))
    assert_same_rows(redacted_df.drop("candidates"), docs_df.drop("candidates"))
    assert redact_texts(spark, forest, []) == []


def test_expectation_maximisation_recovers_labelling_function_reliability():
    rng = np.random.default_rng(0)
    reliability = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = true_labels * np.where(rng.random((50_000, 4)) < reliability, 1, -1)
    votes, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    estimated = weak_supervision.estimate_reliability(votes, counts)
    assert estimated == pytest.approx(reliability, abs=0.02)
    weights = weak_supervision.fit_classifier(
        votes, weak_supervision.posterior(votes, estimated), counts, np.zeros(4)
    )
    assert weights == pytest.approx(weak_supervision.log_odds(estimated), abs=0.02)


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [*"+-.@ ()_%🙂\n", "a", "b.c", "a@b.c", "0", "255", "256", "007"]
    fragments += ["1.2.3.4", "4111111111111111", "+49 30 1234"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(2000)),
    ]
    doc_ids = [None, 1, 2, 3, 4, 4, *range(6, len(texts))]
    result_rows = (
        find_personal_data(with_clashing_columns(documents(spark, texts, doc_ids)))
        .toArrow()
        .to_pylist()
    )
    rule_spans = [
        (
            row["doc_id"],
            [
                (span["kind"], span["start"], span["end"])
                for span in row["spans"]
                if span["by_rule"]
            ],
        )
        for row in result_rows
    ]
    assert_same_rows(rule_spans, zip(doc_ids, map(spans_by_rule, texts)))


def test_pii_scan_handles_pathological_texts_and_empty_input(spark):
    result_df = find_personal_data(documents(spark, LONG_RUNS))
    assert [
        kinds for _, kinds in to_sorted_tuples(result_df.select("doc_id", "spans.kind"))
    ] == [[], [], [], ["email"], []]
    assert find_personal_data(documents(spark, [])).count() == 0


def test_pii_scan_on_sample_keeps_rule_spans_and_does_not_flag_clean_documents(
    spark, sample
):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample, "documents")
    }
    result_rows = to_sorted_tuples(queries.personal_data_spans(spark, sample))
    assert len(result_rows) == len(texts)
    for doc_id, *counts, digest, spans in result_rows:
        expected = spans_by_rule(texts[doc_id])
        expected_strings = [":".join(map(str, span)) for span in expected]
        assert counts == [sum(span[0] == kind for span in expected) for kind in RULES]
        assert digest == hashlib.sha256(",".join(expected_strings).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in expected_strings
        ] == expected_strings
        assert not spans or expected or re.search(r"\d{16}", texts[doc_id])


def test_classifier_adds_spans_supported_by_labelling_functions(spark):
    redactions = {
        "Write to jo.roe [at] post [dot] org soon": "Write to [EMAIL] soon",
        "Please call (415) 555-0134.": "Please call [PHONE].",
        "SSN: 219-09-9999": "SSN: [NATIONAL_ID]",
        "to account DE89 3704 0044 0532 0130 00 now": "to account [IBAN] now",
        "Dear Maria Quillfeather, and Dr. Okonkwo too": "Dear [NAME], and [NAME] too",
        "she lives at 12 Hollow Oak Lane.": "she lives at [ADDRESS].",
        "my card 4111 1111 1111 1112 had a typo": "my card [CARD] had a typo",
        "+4111111111111@mail.org and 10.0.0.1": "[EMAIL] and [IP]",
    }
    unchanged = [None, "The General Public License", "order number 219-09-9999"]
    unchanged += ["version 300.1.2.3", "in Quiet Harbour"]
    docs_df = with_clashing_columns(documents(spark, [*redactions, *unchanged]))
    for model in (
        fit_span_model(docs_df),
        fit_span_model(read_documents(spark, sample_dir("sf0.1"))),
    ):
        result_df = redact_personal_data(docs_df, model)
        assert not re.search("Python|Exchange", get_physical_plan(result_df))
        assert [
            text for _, text in to_sorted_tuples(result_df.select("doc_id", "text"))
        ] == [*redactions.values(), *unchanged]
