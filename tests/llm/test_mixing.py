"""Tests for source mixing against hand-computed targets, and for pivotal rounding invariants."""

from collections import Counter

import numpy as np
import pytest

from creditloom.llm.jobs import plan_default_mix
from creditloom.llm.mixing import (
    apply_mix,
    assign_round_robin_weights,
    compute_document_sizes,
    pivotal_round,
    plan_mix,
    round_group,
)
from creditloom.session import create_local_dataframe
from tests.llm.corpus import collect_sorted_records, with_clashing_columns


def make_documents_with_source(spark, rows):
    records = [
        (doc_id, None if size is None else "w " * size, source)
        for doc_id, size, source in rows
    ]
    return create_local_dataframe(
        spark, records, "doc_id long, text string, source string"
    )


def test_rounding_preserves_weighted_total_and_expected_values():
    fractions = np.array([0.1, 0.5, 0.0, 0.9, 0.3, 0.75, 0.5])
    sizes = np.array([50, 3, 4, 20, 1, 8, 3])
    draws = np.random.default_rng(0).random((6000, len(sizes)))
    outcomes = np.array([pivotal_round(fractions, sizes, draw) for draw in draws])
    assert np.allclose(outcomes @ sizes, fractions @ sizes)
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert np.allclose(outcomes.mean(axis=0), fractions, atol=0.02)


def test_large_document_is_rounded_without_bias_and_never_left_fractional():
    sizes = np.array([2000.0, *[50.0] * 200])
    rng = np.random.default_rng(0)
    outcomes = np.array(
        [round_group(np.full(201, 0.4), sizes, rng) for _ in range(2000)]
    )
    assert set(outcomes[:, 0]) == {0, 1} and np.allclose(
        outcomes @ sizes, 0.4 * sizes.sum()
    )
    assert np.allclose(outcomes.mean(axis=0), 0.4, atol=0.05)


def test_redistributes_excess_from_capped_sources(spark):
    # In code point order, the source weights are 5, 2, 1, 5 and 2 (null). "a" hits its cap only after redistribution.
    docs_df = make_documents_with_source(
        spark,
        [(0, 10, "Z"), (1, 60, "a"), (2, 600, "b"), (3, None, "é"), (4, 330, None)],
    )
    targets = {
        row["source"]: row["target"]
        for row in collect_sorted_records(plan_default_mix(docs_df), "doc_id")
    }
    assert targets == pytest.approx(
        {"Z": 30, "a": 180, "b": 790 / 3, "é": 0, None: 2 * 790 / 3}
    )


@pytest.mark.parametrize("fan_in", [8, 1024])
def test_source_totals_are_within_one_document_of_target(spark, fan_in):
    docs_df = make_documents_with_source(
        spark,
        [(index, 1 + index * 7 % 40, f"s{index % 9 // 2}") for index in range(900)],
    )

    def collect_plan(df):
        sizes_df = compute_document_sizes(df)
        return collect_sorted_records(
            plan_mix(
                sizes_df, assign_round_robin_weights(sizes_df, (5, 2, 1)), fan_in=fan_in
            ),
            "doc_id",
        )

    rows = collect_plan(docs_df)
    sampled_word_counts = Counter()
    assert len(rows) == 900 and rows == collect_plan(docs_df.repartition(5))
    for row in rows:
        sampled_word_counts[row["source"], row["target"]] += row["copies"] * row["size"]
        assert abs(row["copies"] - row["target"] / row["source_size"]) < 1
    assert all(
        abs(word_count - target) < 40
        for (_, target), word_count in sampled_word_counts.items()
    )


def test_excludes_unweighted_sources_and_enforces_caps(spark):
    sizes_df = compute_document_sizes(
        make_documents_with_source(spark, [(0, 5, "kept"), (1, 200_000, "unnamed")])
    )
    weights_df = create_local_dataframe(
        spark, [("kept", 1.0)], "source string, weight double"
    )
    assert [
        row["copies"]
        for row in collect_sorted_records(plan_mix(sizes_df, weights_df), "doc_id")
    ] == [3, 0]


def test_apply_mix_replicates_rows_unchanged(spark):
    rows = [(None, 2, "a"), (1, 3, "a"), (1, 3, "a"), (2, 0, "a"), (3, None, None)]
    rows += [(9 + index, 1, None) for index in range(92)]
    docs_df = with_clashing_columns(
        make_documents_with_source(spark, rows), "copies", "size", "copy"
    )
    mixed_df = apply_mix(docs_df, plan_default_mix(docs_df))
    counts = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.schema == docs_df.schema and set(mixed_df.collect()) <= set(
        docs_df.collect()
    )
    assert [counts[doc_id] for doc_id in (None, 1, 2, 3)] == [
        3,
        6,
        0,
        0,
    ] and counts.total() == 9 + 76


def test_empty_input_produces_empty_mix(spark):
    assert (
        apply_mix(
            make_documents_with_source(spark, []),
            plan_default_mix(make_documents_with_source(spark, [])),
        ).count()
        == 0
    )
