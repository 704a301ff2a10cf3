"""PII detectors: regexes that extract candidate spans, and the labeling functions that vote on each candidate."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from skyledger.llm.spans import any_word_pattern, find_match_spans

# PII kinds, in tie-break order for spans with the same start offset.
KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "name", "address")

LABELERS = ("shape", "checksum", "gazetteer", "cue", "impersonal_context")

# Features the final classifier uses in addition to the votes, as (span field, regex) pairs.
_TRAIT_PATTERNS = {
    "opens_sentence": ("before", r"(?:^|[.!?\n])\s*\z"),
    "follows_colon": ("before", r"[:=]\s*\z"),
    "runs_on": ("after", r"^(?:\w|[./-]\d)"),
    "is_long": ("value", r"(?s)^.{24}"),
}
TRAITS = tuple(_TRAIT_PATTERNS)

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = """
    Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Bob Camille Carlos Carmen Catherine Charles Christian
    Christopher Claire Claudia Daniel David Elena Elizabeth Emily Emma Francisco François George Hans Isabel Isabelle
    Jacques James Jane Javier Jean Jennifer Jessica John Jorge José Joseph Juan Julia Jürgen Karen Klaus Laura Linda
    Lisa Lucía Luis Lukas Manuel Margaret Maria María Marie Mark Martin Mary Matthew Michael Michel Miguel Monika
    Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan
    Steven Susan Thomas Ursula William Wolfgang
"""

# Words indicating that a capitalised word pair names a place, organisation or work rather than a person.
_NON_PERSON_WORDS = """
    Airport Avenue Bank Bridge City College Company Corporation County Foundation Hospital Inc Institute International
    Island Lake License Ltd Museum National New North Park Public River Road School South Square States Street United
    University
"""

# Keywords that precede non-personal identifiers, such as version or order numbers.
_IMPERSONAL_CONTEXT_WORDS = "version build release order invoice isbn sku serial tracking model part section chapter patent ticket"

# Role-based mailboxes and example domains, which do not identify a person.
_ROLE_EMAIL_PATTERN = (
    r"(?i)^(?:info|support|sales|admin|no-?reply|webmaster|postmaster)\b|\bexample\b"
)
_COMMON_DOMAINS = r"(?i)\W(?:com|org|net|edu|gov|io|de|fr|es|uk)$"
_EMAIL_CUES = any_word_pattern(
    "e-?mail mail contact write reach from cc correo courriel"
)

# Toll-free numbers, which belong to businesses.
_TOLL_FREE = r"^(?:\+1)?\W*0?8(?:00|33|44|55|66|77|88)\W"
_PHONE_CUES = any_word_pattern(
    "call phone tel telephone mobile cell fax reach telefon téléphone teléfono"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    weighted_digits = transform(
        split(reverse(_extract_digits(value)), ""), weight_digit
    )
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0


def _has_phone_length(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _passes_mod_97(value: Column) -> Column:
    chars = split(regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1"), "")
    numbers = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


class PiiDetector(NamedTuple):
    """A detector for one kind of PII, with the patterns its labeling functions use to vote on matches.

    Matches of ``pattern`` that also match ``plausible`` are candidates. ``clue`` is a prefilter that must match every
    text containing a candidate. If ``is_rule`` is set, a candidate that passes ``checksum`` is classified as PII
    regardless of the other votes.
    """

    kind: str
    pattern: str
    clue: str
    cues: str
    shape: str | None = None
    listed: str | None = None
    unlisted: str | None = None
    checksum: Callable[[Column], Column] | None = None
    plausible: str = ""
    is_rule: bool = False


# The first four patterns are equivalent to their naive forms, but run in linear time and constant stack on long inputs.
PII_DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        cues=_EMAIL_CUES,
        shape=r"^[A-Za-z][^@]*+@.*\.[A-Za-z]{2,}$",
        listed=_COMMON_DOMAINS,
        unlisted=_ROLE_EMAIL_PATTERN,
        is_rule=True,
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        clue="[0-9]",
        cues=any_word_pattern("ip address host client login from"),
        shape=r"[1-9][0-9]\.",
        unlisted=r"^(?:0|10|127|192\.168|255)\.",
        checksum=_has_valid_octets,
        is_rule=True,
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        clue="[0-9]",
        cues=any_word_pattern(
            "card credit debit visa mastercard amex karte carte tarjeta"
        ),
        shape=r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}$|^\d{4}([ -]?)\d{6}\2\d{5}$",
        listed=r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
        checksum=_passes_luhn,
        plausible=r"^(?:\D?\d){12,19}$",
        is_rule=True,
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        clue=r"\+",
        cues=_PHONE_CUES,
        shape=r"^\+\d{1,3}[ .-]\(?\d{1,4}\)?[ .-]\d",
        listed=r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
        unlisted=_TOLL_FREE,
        checksum=_has_phone_length,
        is_rule=True,
    ),
    PiiDetector(
        "email",
        r"(?i)(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        clue=r"[\[(]",
        cues=_EMAIL_CUES,
        shape=r"(?i)[\[(]dot[\])]",
        listed=_COMMON_DOMAINS,
        unlisted=_ROLE_EMAIL_PATTERN,
    ),
    PiiDetector(
        "phone",
        r"(?=[(\d])(?<![\w+(]|\d[ .-])(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d{2,4}[ /-]\d{3,4} ?\d{3,4})"
        r"(?![ .-]?\d)",
        clue="[0-9]",
        cues=_PHONE_CUES,
        shape=r"^(?:\([2-9]\d\d\) ?|[2-9]\d\d-)[2-9]\d\d-",
        unlisted=_TOLL_FREE,
    ),
    PiiDetector(
        "national_id",
        r"(?=\d)(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
        clue="[0-9]",
        cues=any_word_pattern("ssn social tax taxpayer"),
        shape=r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)",
        unlisted=r"^(?:000|666)",
    ),
    PiiDetector(
        "iban",
        r"[A-Z](?<!\w.)[A-Z]\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        clue="[0-9]",
        cues=any_word_pattern("iban account bank transfer konto compte cuenta"),
        listed=r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
        checksum=_passes_mod_97,
    ),
    PiiDetector(
        "name",
        r"\p{Lu}(?<!\p{L}.)(?:(?<=[MD])(?:rs?|s)\.? \p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?"
        r"|\p{Ll}++ (?![MD](?:rs?|s)\b)\p{Lu}\p{Ll}++(?!\p{L}| \p{Lu}\p{Ll}))",
        clue="",
        cues=any_word_pattern(
            r"dear name\x20is name signed contact regards sincerely patient herr frau madame señora?"
        )
        + r"\W{1,3}\z",
        shape=r"^(?:Mrs?|Ms|Dr)\b",
        listed=rf"^(?:\S+ )?(?:{'|'.join(_GIVEN_NAMES.split())}) ",
        unlisted=any_word_pattern(_NON_PERSON_WORDS),
    ),
    PiiDetector(
        "address",
        r"\d(?<![\w.,-].)\d{0,4} (?:\p{Lu}\p{Ll}++ ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Way|Court|Place)\b",
        clue="[0-9]",
        cues=any_word_pattern("address lives? living resides? home ship deliver"),
        listed=r" (?:Street|Avenue|Ave|Road|Rd|Lane)$",
    ),
)


def _vote(text: Column, yes: str | None = None, no: str | None = None) -> Column:
    """Return -1 if the text matches ``no``, otherwise 1 if it matches ``yes``, otherwise 0 (abstain)."""
    votes = [
        when(text.rlike(pattern), vote)
        for pattern, vote in ((no, -1), (yes, 1))
        if pattern
    ]
    return coalesce(*votes, lit(0))


def _find_candidates(detector: PiiDetector, text: Column) -> Column:
    def build_candidate(span: Column) -> Column:
        value, before = span["value"], span["before"]
        passes_checksum = detector.checksum(value) if detector.checksum else lit(True)
        votes = array(
            _vote(value, detector.shape, r"^\D*+(\d)(?:\D*+\1){8,}+\D*$"),
            when(passes_checksum, 1).otherwise(-1) if detector.checksum else lit(0),
            _vote(value, detector.listed, detector.unlisted),
            _vote(before, detector.cues),
            _vote(
                before,
                no=any_word_pattern(_IMPERSONAL_CONTEXT_WORDS)
                + r"(?: (?:no|number|id))?\W{1,3}\z",
            ),
        )
        return struct(
            span["start"].alias("start"),
            lit(KINDS.index(detector.kind)).alias("kind_order"),
            span["end"].alias("end"),
            lit(detector.kind).alias("kind"),
            (passes_checksum if detector.is_rule else lit(False)).alias("by_rule"),
            votes.alias("votes"),
            array(
                *(
                    _vote(span[field], pattern)
                    for field, pattern in _TRAIT_PATTERNS.values()
                )
            ).alias("traits"),
        )

    spans = F.filter(
        find_match_spans(text, detector.pattern, detector.clue),
        lambda span: span["value"].rlike(detector.plausible),
    )
    return transform(spans, build_candidate)


def candidates(text: Column) -> Column:
    """Return all PII candidates in a text, sorted by ``start`` and kind.

    Each candidate also has ``end``, ``kind``, ``by_rule``, ``votes`` and ``traits`` fields.
    """
    return sort_array(
        concat(*(_find_candidates(detector, text) for detector in PII_DETECTORS))
    )
