"""Tests for PII detection against a Python regex reference. All addresses and numbers here are synthetic."""

import hashlib
import random
import re

from creditloom.llm.jobs import pii_report, read_corpus_table
from creditloom.llm.pii import BASE_RECOGNIZERS, detect_pii, mask_pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_jvm_only_plan,
    make_documents_df,
    collect_sorted_records,
    with_clashing_columns,
)
from tests.support import get_sample_data_dir


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts, **options):
    rows = collect_sorted_records(
        detect_pii(make_documents_df(spark, texts), **options), "doc_id"
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        for row in rows
    ]


def test_base_spans_match_reference_on_random_text(spark):
    fragments = "a@b.c @ . _ - + 1 0 256 0000000000007 1.2.3.4 4111111111111111 +1(555)0100 é 😀 x.y order \n".split(
        " "
    )
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices([*fragments, " ", " "], k=rng.randrange(14)))
        for _ in range(3000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "4111 1111-1111 1111@b.c",
        "version 1.2.3.4",
        *random_texts,
    ]
    assert collect_pii_spans(spark, texts, recognizers=BASE_RECOGNIZERS) == [
        reference_spans(text) for text in texts
    ]


def test_handles_long_texts_and_many_matches_without_truncation(spark):
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "a@b.example " * 20_000,
    ]
    spans = collect_pii_spans(spark, texts)
    assert spans[:4] == [[], [], [], [("email", 0, 200_003)]]
    assert spans[4] == reference_spans(texts[4])


def test_extended_recognizers_use_checksums_and_context_keywords(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": [("iban", 4, 31)],
        "DE89370400440532013000.": [("iban", 0, 22)],
        "iban DE89370400440532013001": [],
        "SSN: 123-45-6789": [("us_ssn", 5, 16)],
        "hers 123-45-6789": [("us_ssn", 5, 16)],
        "order 123-45-6789": [],
        "SSN: 123456789": [("us_ssn", 5, 14)],
        "part 123456789": [],
        "ssn 666-45-6789": [],
        "ssn or invoice 123456789": [],
        "Téléphone 01 23 45 67 89": [("national_phone", 10, 24)],
        "(212) 555-0100 (mobile)": [("national_phone", 0, 14)],
        "hotel 212 555 0100": [],
        "from 2001:db8::8a2e:370:7334.": [("ipv6", 5, 28)],
        "at 12:30:45 in a::b::c1": [],
        "social insurance 130 692 544": [("ca_sin", 17, 28)],
        "social insurance 130 692 545": [],
    }
    assert collect_pii_spans(spark, list(cases)) == list(cases.values())


def test_context_keywords_adjust_score(spark):
    texts = [f"{prefix} 4111111111111111" for prefix in ("order", "and", "Visa")]
    rows = collect_sorted_records(detect_pii(make_documents_df(spark, texts)), "doc_id")
    penalized_score, base_score, boosted_score = (
        row["spans"][0]["score"] for row in rows
    )
    assert penalized_score < base_score < boosted_score


def test_masking_replaces_only_pii_spans(spark):
    texts = [
        "😀 a@b.example\nat 192.0.2.1.",
        "+4111111111111111@b.example!",
        *EDGE_CASE_TEXTS,
    ]
    masked_texts = [
        row["text"]
        for row in collect_sorted_records(
            mask_pii(make_documents_df(spark, texts)), "doc_id"
        )
    ]
    assert masked_texts == ["😀 <email>\nat <ip>.", "<email>!", *EDGE_CASE_TEXTS]


def test_handles_empty_input_duplicate_rows_and_extra_columns(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows=[(None, "a@b.example")] * 2), "spans", "found"
    )
    assert [(len(row.spans), row.found) for row in detect_pii(docs_df).collect()] == [
        (1, "mine")
    ] * 2
    assert detect_pii(make_documents_df(spark)).count() == 0


def test_report_spans_hashes_and_counts_match_reference(spark):
    data_dir = get_sample_data_dir("sf0.01")
    report_df = pii_report(spark, data_dir)
    assert_jvm_only_plan(report_df)
    for row, doc in zip(
        collect_sorted_records(report_df, "doc_id"),
        collect_sorted_records(read_corpus_table(spark, data_dir), "doc_id"),
        strict=True,
    ):
        spans = reference_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized_spans,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
