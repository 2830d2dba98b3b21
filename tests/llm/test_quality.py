"""Tests for quality rules against a pure-Python reference, and for the likelihood ratio against held-out labels."""

import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditloom.llm.jobs import read_corpus_table, trusted_ids
from creditloom.llm.quality import (
    QualityModel,
    assess_quality,
    fit_quality_model,
    filter_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_jvm_only_plan,
    make_documents_df,
    generate_text,
    collect_sorted_records,
    with_clashing_columns,
    split_words,
)
from tests.support import get_sample_data_dir

NEUTRAL_MODEL = QualityModel((0.0, 0.0))


def reference_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    base_failed = len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": base_failed,
        "kept": not base_failed,
    }


def assert_metrics_match_reference(spark, texts):
    for row, text in zip(
        collect_sorted_records(
            assess_quality(make_documents_df(spark, texts), NEUTRAL_MODEL), "doc_id"
        ),
        texts,
        strict=True,
    ):
        assert {
            name: row[name] for name in reference_metrics(None)
        } == reference_metrics(text)


def test_metrics_match_reference_on_edge_cases_and_thresholds(spark):
    unique_words = [f"w{index}" for index in range(60)]
    half_repeated = unique_words[:15] * 2 + unique_words[15:45]
    boundary_texts = [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words[:50],
            half_repeated,
            half_repeated[:-1],
        )
    ]
    assert_metrics_match_reference(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            "a a a",
            "a a a a",
            "x\nx\n \n \nx \nx",
            "<#> 5% a|b",
        ],
    )


@given(st.lists(st.text("ab é#\n\t", max_size=80), min_size=20, max_size=20))
def test_metrics_match_reference_on_random_text(spark, texts):
    assert_metrics_match_reference(spark, texts)


def test_metrics_match_reference_on_very_long_text(spark):
    assert_metrics_match_reference(
        spark,
        [
            generate_text(1, 100_000) + " " + generate_text(1, 50_000),
            "same\n" * 100_000,
        ],
    )


def test_predictions_match_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.01")
    docs_df = read_corpus_table(spark, data_dir)
    model = fit_quality_model(
        docs_df, trusted_ids(spark, data_dir).where("doc_id % 2 = 0")
    )
    labels_df = read_corpus_table(spark, data_dir, "labels").where(
        "doc_id % 2 = 1 OR quality = 0"
    )
    rows = collect_sorted_records(
        assess_quality(docs_df, model)
        .where("NOT base_failed")
        .join(labels_df, "doc_id"),
        "doc_id",
    )
    high_quality_preds, low_quality_preds = (
        [row["kept"] for row in rows if row["quality"] == label] for label in (1, 0)
    )
    assert sum(high_quality_preds) / len(high_quality_preds) > 0.99
    assert (
        len(low_quality_preds) > 10
        and sum(low_quality_preds) / len(low_quality_preds) < 0.1
    )


def test_quality_score_is_length_normalized(spark):
    low_quality_text = " | ".join(generate_text(0, 200).split())
    docs_df = make_documents_df(
        spark,
        [
            low_quality_text,
            " | ".join([low_quality_text] * 8),
            *(generate_text(seed, 200) for seed in range(1, 30)),
        ],
    )
    rows = collect_sorted_records(
        assess_quality(
            docs_df, fit_quality_model(docs_df, docs_df.where("doc_id > 9"))
        ),
        "doc_id",
    )
    assert rows[0]["quality_score"] == pytest.approx(rows[1]["quality_score"], rel=0.02)
    assert [row["kept"] for row in rows] == [False] * 2 + [True] * 29


def test_falls_back_to_rules_without_trusted_documents(spark):
    docs_df = make_documents_df(spark, [generate_text(0, 60), None])
    model = fit_quality_model(docs_df, make_documents_df(spark), buckets=8)
    assert [
        row["doc_id"]
        for row in collect_sorted_records(filter_by_quality(docs_df, model), "doc_id")
    ] == [0]
    assert (
        assess_quality(
            make_documents_df(spark),
            fit_quality_model(make_documents_df(spark), docs_df, buckets=8),
        ).count()
        == 0
    )


def test_preserves_extra_columns_and_duplicate_rows(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows=[(None, generate_text(0, 60))] * 2),
        "kept",
        "words",
        "N_WORDS",
    )
    assert filter_by_quality(docs_df, NEUTRAL_MODEL).collect() == docs_df.collect()
    assert (
        assess_quality(docs_df, NEUTRAL_MODEL)
        .select("kept", "n_words", "words")
        .collect()
        == [(True, 60, "mine")] * 2
    )
    assert_jvm_only_plan(filter_by_quality(docs_df, NEUTRAL_MODEL))
