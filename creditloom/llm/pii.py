"""Detect and mask PII using only built-in Spark functions, without a shuffle.

For each PII type, a regex finds candidate spans, a validator such as a checksum confirms them, and
nearby context words raise or lower their scores. Distinctive types have a base score high enough to
be reported in any context; a plain digit sequence needs a supporting context word.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.functions.names import Sql, literal
from creditloom.llm.rows import let, unnest_columns, nest_columns, expand_struct_once

MIN_SCORE = 0.5
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2
CONTEXT_CHARS_BEFORE = 40
CONTEXT_CHARS_AFTER = 20

_PHONE_CONTEXT_WORDS = (
    "call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"
)
# Context words that indicate a number is not PII.
_NEGATIVE_CONTEXT_WORDS = "invoice|isbn|order|serial|sku|tracking|version"
# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    ``pattern`` is a Java regex that must not match an empty string. ``valid`` is a SQL predicate on the
    matched text ``found`` and its ``digits``; the base ``score`` may also reference them. ``cues`` is a
    regex alternation of context words, matched as whole words and case-insensitively. ``trigger`` is a
    cheap prefilter regex that every match must contain, so most texts can skip the full search.
    """

    kind: str
    pattern: str
    valid: Sql
    score: float | Sql
    cues: str
    trigger: str = "[0-9]"


def is_luhn_valid(digits: Sql) -> Sql:
    """Build a SQL predicate that validates a digit string with the Luhn checksum used by payment cards."""
    digit = f"int(substr({digits}, -place, 1))"
    term = f"if(place % 2 = 1, {digit}, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[{digit}])"
    return f"aggregate(sequence(1, length({digits})), 0, (total, place) -> total + {term}) % 10 = 0"


def is_mod97_valid(iban: Sql) -> Sql:
    """Build a SQL predicate that validates the mod-97 checksum (ISO 7064) of an IBAN without spaces."""
    value = f"instr('{string.digits}{string.ascii_uppercase}', symbol) - 1"
    values = f"transform(regexp_extract_all(substr({iban}, 5) || left({iban}, 4), '.', 0), symbol -> {value})"
    return f"aggregate({values}, 0, (rest, value) -> (rest * if(value < 10, 10, 100) + value) % 97) = 1"


def _with_boundaries(pattern: str) -> str:
    return rf"(?<![\w+])(?<![0-9][-./\x20])(?:{pattern})(?!\w|[-./\x20][0-9])"


def _iban_pattern() -> str:
    patterns = (
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return rf"(?=[A-Z]{{2}}[0-9])(?<!\w)(?:{'|'.join(patterns)})(?!\w)"


# Possessive quantifiers prevent Java regex recursion on long matches. Lookbehinds avoid retrying at every
# character of a long run; \G still allows an address to start where the previous match ended.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        0.9,
        "contact|correo|courriel|e-?mail|mailto",
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(found, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
        0.75,
        "address|client|host|ip|ipv4|login",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        f"if(length(digits) BETWEEN 14 AND 19, {is_luhn_valid('digits')}, false)",
        0.8,
        "amex|card|carte|credit|debit|kreditkarte|mastercard|tarjeta|visa",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "length(digits) BETWEEN 10 AND 15",
        0.75,
        _PHONE_CONTEXT_WORDS,
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        _iban_pattern(),
        is_mod97_valid("replace(found, ' ')"),
        0.8,
        "account|bank|compte|cuenta|iban|konto",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?+\p{XDigit}{1,4}+){2,7}+(?!\w|:\w)",
        "if(regexp_count(found, '[^:]+') = 8, 0, 1) = regexp_count(found, '::') AND digits != ''",
        0.6,
        "address|client|host|ip|ipv6|login",
    ),
    Recognizer(
        "national_phone",
        _with_boundaries(
            r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[-.\x20])[0-9]{3}[-.\x20][0-9]{4}|0[1-9](?:[-./\x20]?[0-9]){7,10}+"
        ),
        "true",
        "if(found LIKE '(%' OR found LIKE '___-___-____', 0.55, 0.3)",
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "us_ssn",
        _with_boundaries(r"[0-9]{3}([-\x20]?)[0-9]{2}\1[0-9]{4}"),
        "digits NOT RLIKE '^(000|666|9|...00|.....0000)'",
        "if(found LIKE '___-__-____', 0.55, 0.3)",
        "social security|ssn",
    ),
    Recognizer(
        "ca_sin",
        _with_boundaries(r"[1-79][0-9]{2}([-\x20]?)[0-9]{3}\1[0-9]{3}"),
        is_luhn_valid("digits"),
        0.3,
        "assurance sociale|(?-i:SIN)|social insurance",
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column: an array of (start, end, kind, score), sorted by start and then recognizer order.

    Offsets are zero-based code points, and ``end`` is exclusive. Within a kind, matches are leftmost
    and non-overlapping, and those that fail validation are dropped without a retry. Spans of different
    kinds may overlap. Context never lowers a base recognizer's score below ``MIN_SCORE``. Null or empty
    text has no spans, and duplicate rows get identical spans.
    """
    return unnest_columns(_with_spans(docs, recognizers, min_score), {"spans": "spans"})


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<email>``; null text stays null.

    Overlapping spans are merged and labeled with the first span's kind.
    """
    preceding_text = "concat_ws('', slice(characters, covered[place] + 1, span.start - covered[place]))"
    masked_segment = f"if(span.start < covered[place], '', concat({preceding_text}, '<', span.kind, '>'))"
    masked_text = let(
        f"concat_ws('', transform(spans, (span, place) -> {masked_segment}), substr(text, array_max(covered) + 1))",
        characters="regexp_extract_all(text, '(?s).', 0)",
        covered=_prefix_scan("concat(array(0), spans.end)", "greatest(own, earlier)"),
    )
    return unnest_columns(
        _with_spans(docs, recognizers, min_score),
        {"text": f"if(size(spans) = 0, text, {masked_text})"},
    )


def _with_spans(
    docs: DataFrame, recognizers: Sequence[Recognizer], min_score: float
) -> DataFrame:
    trigger_aliases = {
        recognizer.trigger: f"trigger_{rank}"
        for rank, recognizer in enumerate(recognizers)
    }
    candidate_spans = ", ".join(
        f"if({trigger_aliases[recognizer.trigger]}, {_scored_matches(recognizer, rank)}, array())"
        for rank, recognizer in enumerate(recognizers)
    )
    spans = let(
        "transform(accepted, span -> struct(span.start, span.end, span.kind, span.score))",
        **{
            alias: f"text RLIKE {literal(trigger)}"
            for trigger, alias in trigger_aliases.items()
        },
        accepted=f"sort_array(filter(concat({candidate_spans}), span -> span.score >= {literal(float(min_score))}))",
    )
    return expand_struct_once(
        nest_columns(docs, {"text": "text"}), f"struct({spans} AS spans)"
    )


def _scored_matches(recognizer: Recognizer, rank: int) -> Sql:
    """Build a SQL expression for a recognizer's scored spans.

    Spark does not return match offsets, so they are computed as a running total of match and gap lengths.
    """
    pattern = literal(recognizer.pattern)
    adjusted_score = (
        f"{recognizer.score} + if({_context_contains(recognizer.cues)}, {CONTEXT_BONUS}, 0)"
        f" - if({_context_contains(_NEGATIVE_CONTEXT_WORDS)}, {NEGATIVE_CONTEXT_PENALTY}, 0)"
    )
    score = let(
        f"if({recognizer.valid}, double(least(1, {adjusted_score})), NULL)",
        digits="regexp_replace(found, '[^0-9]', '')",
        context=f"concat_ws(' ', right(gaps[nth], {CONTEXT_CHARS_BEFORE}), left(gaps[nth + 1], {CONTEXT_CHARS_AFTER}))",
    )
    span = f"""named_struct(
        'start', ends[nth] - length(found), 'rank', {rank}, 'end', ends[nth],
        'kind', {literal(recognizer.kind)}, 'score', {score})"""
    return let(
        f"transform(matches, (found, nth) -> {span})",
        matches=f"regexp_extract_all(text, {pattern}, 0)",
        gaps=f"if(size(matches) = 0, array(), split(text, {pattern}))",
        ends=_prefix_scan(
            "transform(matches, (found, nth) -> length(gaps[nth]) + length(found))",
            "own + earlier",
        ),
    )


def _context_contains(context_words: str) -> Sql:
    return "context RLIKE " + literal(
        rf"(?iu)(?<!\p{{L}})(?:{context_words})(?!\p{{L}})"
    )


def _prefix_scan(values: Sql, combine_expr: Sql) -> Sql:
    """Build an inclusive prefix scan over an integer array in O(log n) passes (Hillis and Steele, 1986)."""
    shifted = (
        "slice(concat(array_repeat(0, shiftleft(1, pass)), folded), 1, size(folded))"
    )
    scan_step = f"zip_with(folded, {shifted}, (own, earlier) -> {combine_expr})"
    return let(
        f"aggregate(sequence(0, int(log2(size(items) + 1))), items, (folded, pass) -> {scan_step})",
        items=values,
    )
