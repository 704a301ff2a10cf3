"""Synthetic training data to bootstrap the secret scanner until a team has its own reviewed findings.

All values are randomly generated from well-known formats. None is a real credential.
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    pmod,
    sequence,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.secret_scan import DICTIONARY
from skyledger.llm.spans import CONTEXT_CHARS


class ValueSpec(NamedTuple):
    """A value format: one of ``prefixes``, then ``fewest`` to ``most`` samples from ``parts`` joined by ``glue``."""

    parts: str | list[str]
    fewest: int
    most: int
    prefixes: tuple[str, ...] = ("",)
    glue: str = ""


_HEX = digits + "abcdef"
_BASE62 = ascii_letters + digits
_WORDS = DICTIONARY.split()
_SYLLABLES = [
    consonant + vowel
    for consonant in "bdghlmnrst"
    for vowel in ("a", "e", "i", "on", "er", "u")
]

_PROVIDER_KEYS = [
    ValueSpec(ascii_uppercase + digits, 16, 16, ("AKIA", "ASIA")),
    ValueSpec(ascii_uppercase, 16, 16, ("AKIA", "ASIA")),
    ValueSpec(ascii_letters, 20, 40, ("ghp_", "hf_", "sk_live_")),
    ValueSpec(
        _BASE62,
        20,
        48,
        ("ghp_", "gho_", "glpat-", "sk_live_", "sk-", "hf_", "npm_", "xoxb-"),
    ),
    ValueSpec(_BASE62 + "_-", 35, 140, ("AIza", "eyJ", "SG.")),
    ValueSpec(_BASE62 + "+/", 200, 400, ("-----BEGIN PRIVATE KEY-----\n",)),
]
_RANDOM_TEXT = [ValueSpec(_BASE62, 16, 64), ValueSpec(_BASE62 + "+/", 24, 88)]
_RANDOM_HEX = [
    ValueSpec(_HEX, 12, 64),
    ValueSpec(_HEX.upper(), 12, 64),
    ValueSpec(ascii_lowercase + digits, 12, 40),
]
_PASSWORDS = [
    ValueSpec(_BASE62 + "!#$%*@", 8, 20),
    ValueSpec(_BASE62, 8, 14),
    ValueSpec(_HEX + "!#$%&*", 12, 44),
]
_PLAIN_VALUES = [
    ValueSpec(_WORDS, 2, 5, glue="_"),
    ValueSpec(_WORDS, 2, 5, glue="-"),
    ValueSpec(_WORDS, 2, 5, ("/", "v2/"), "/"),
    ValueSpec(_WORDS, 2, 4, glue="."),
    ValueSpec([word.upper() for word in _WORDS], 2, 5, ("", "YOUR_", "$"), "_"),
    ValueSpec([word.title() for word in _WORDS], 2, 5, ("", "get")),
    ValueSpec(_WORDS, 1, 2, ("", "${", "<", "{{")),
    ValueSpec(_SYLLABLES, 3, 10, ("", "T")),
    ValueSpec("x", 8, 40, ("", "ghp_", "sk-")),
    ValueSpec("X", 16, 40, ("", "AKIA")),
    ValueSpec("*", 6, 24),
    ValueSpec("0", 8, 40),
]
_NUMBERS = [
    ValueSpec(digits, 6, 24),
    ValueSpec([f"{i * 7919 % 65536:04x}" for i in range(64)], 5, 8, glue="-"),
]

# Context templates, with {} as the placeholder for the value.
_CREDENTIAL_TEMPLATES = [
    "password={}",
    'password = "{}"',
    "PASSWORD={}",
    "db_passwd: {}",
    'token = "{}"',
    "access_token={}",
    '"client_secret": "{}",',
    "api_key = '{}'",
    "export SECRET_KEY={}",
    "Authorization: Bearer {}",
    "postgres://app:{}",
    "my token is {}",
]
_IDENTIFIER_TEMPLATES = [
    "commit {}",
    "sha256: {}",
    'checksum = "{}"',
    "md5={}",
    '"request_id": "{}",',
    "uuid={}",
    "ETag: {}",
    "image/png;base64,{}",
    "the token parser changed in revision {}",
]
_NEUTRAL_TEMPLATES = ["{}", "{}", "see {}", 'name = "{}"', "value: {}"]

_PATHS = [
    "",
    "web",
    "crawl/42",
    "src/app.py",
    "config/prod.env",
    "settings.yaml",
    "docs/guide.md",
    "tests/test_api.py",
]
_GENERATED_PATHS = ["package-lock.json", "yarn.lock", "go.sum", "dist/app.min.js"]

# Labelled cases as (value specs, context templates, file paths, is_secret).
_CASES = [
    (
        _PROVIDER_KEYS,
        _CREDENTIAL_TEMPLATES + 2 * _NEUTRAL_TEMPLATES,
        _PATHS + _GENERATED_PATHS,
        True,
    ),
    (
        _RANDOM_TEXT + _RANDOM_HEX + _PASSWORDS,
        _CREDENTIAL_TEMPLATES,
        _PATHS + _GENERATED_PATHS,
        True,
    ),
    (_RANDOM_TEXT, _NEUTRAL_TEMPLATES, _PATHS, True),
    (_RANDOM_TEXT, _NEUTRAL_TEMPLATES, _GENERATED_PATHS, False),
    (_RANDOM_TEXT, _IDENTIFIER_TEMPLATES, _PATHS, False),
    (
        _RANDOM_HEX + _NUMBERS,
        _IDENTIFIER_TEMPLATES + 2 * _NEUTRAL_TEMPLATES,
        _PATHS + _GENERATED_PATHS,
        False,
    ),
    (_PLAIN_VALUES, _CREDENTIAL_TEMPLATES + 2 * _NEUTRAL_TEMPLATES, _PATHS, False),
]


def _random_index(num_choices: Column | int, *salt: Column | str) -> Column:
    """Return a deterministic index in ``[0, num_choices)`` by hashing the row id and the salt."""
    return pmod(xxhash64("id", *map(lit, salt)), num_choices).cast("int")


def _random_choice(
    options: str | list[str] | tuple[str, ...], *salt: Column | str
) -> Column:
    return split(lit("\t".join(options)), "\t")[_random_index(len(options), *salt)]


def _generate_value(spec: ValueSpec, salt: str) -> Column:
    num_parts = spec.fewest + _random_index(spec.most - spec.fewest + 1, salt)
    parts = transform(
        sequence(lit(1), num_parts),
        lambda index: _random_choice(spec.parts, salt, index),
    )
    return concat(_random_choice(spec.prefixes, "prefix"), array_join(parts, spec.glue))


def generate_synthetic_findings(
    spark: SparkSession, rows_per_spec: int = 200
) -> DataFrame:
    """Generate synthetic secrets and hard negatives in typical contexts, in the schema ``fit_secret_forest`` expects."""
    findings = [
        struct(
            _generate_value(spec, "value").alias("value"),
            _random_choice(templates, "place").alias("place"),
            _random_choice(paths, "path").alias("path"),
            lit(is_secret).alias("is_secret"),
        )
        for specs, templates, paths, is_secret in _CASES
        for spec in specs
    ]
    selected_finding = coalesce(
        *(
            when(col("id") % len(findings) == i, finding)
            for i, finding in enumerate(findings)
        )
    )
    filler_spec = ValueSpec(_SYLLABLES + _WORDS, 1, 8, glue=" ")
    before = concat_ws(
        " ",
        _generate_value(filler_spec, "before"),
        lit("and"),
        substring_index("place", "{}", 1),
    )
    after = concat_ws(
        " ", substring_index("place", "{}", -1), _generate_value(filler_spec, "after")
    )
    return (
        spark.range(rows_per_spec * len(findings), numPartitions=1)
        .select("id", inline(array(selected_finding)))
        .select(
            "path",
            substring(before, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            "value",
            substring(after, 1, CONTEXT_CHARS).alias("after"),
            "is_secret",
        )
    )
