"""Tests for applying user-defined pandas functions to groups of any size."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pandas import DataFrame
from pyspark import TaskContext

from creditloom.operators.apply import apply_in_chunks, apply_per_group
from creditloom.operators.ordered import ascending
from creditloom.plans.late_runs import join_runs, measure_runs
from creditloom.session import create_local_dataframe
from tests.support import assert_rows_equal, configured

WORDS = {
    2**63 - 1: "abcdefghijklmnopqrstuvwxyz",
    2**63 - 2: "ab",
    None: "xyz",
    **dict.fromkeys(range(9), "stu"),
}
SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def letters(spark):
    rows = [
        (key, position, letter)
        for key, word in WORDS.items()
        for position, letter in enumerate(word)
    ]
    return create_local_dataframe(
        spark, rows[::-1], "key bigint, place int, letter string"
    ).repartition(4)


def make_concat_fn():
    return lambda pdf: {"word": "".join(pdf["letter"])}


def concat_letters_per_group(letters_df):
    return apply_per_group(
        letters_df, ["key"], make_concat_fn(), "word string", ascending("place")
    )


def test_udf_receives_whole_group_in_order_across_batches(spark, letters, either_plan):
    with configured(spark, SMALL_BATCH_CONFIG):
        assert_rows_equal(concat_letters_per_group(letters), WORDS.items())


def test_chunks_of_large_group_are_merged_in_order(spark, letters, tiny_tasks):
    def merge_words(left, right):
        return {"word": left["word"] + right["word"]}

    with configured(spark, SMALL_BATCH_CONFIG):
        words_df = apply_in_chunks(
            letters,
            ["key"],
            make_concat_fn(),
            merge_words,
            "word string",
            ascending("place"),
        )
        assert_rows_equal(words_df, WORDS.items())


def test_median_is_exact_for_large_group(spark):
    squares_df = spark.range(150_001).selectExpr("0 AS key", "id * id AS value")
    medians_df = apply_per_group(
        squares_df,
        ["key"],
        lambda pdf: {"median": pdf["value"].median()},
        "median double",
    )
    assert_rows_equal(medians_df, [(0, 75_000**2)])


def test_apply_in_chunks_distributes_large_group_across_tasks(spark):
    def get_partition_ids(pdf):
        return {"tasks": [TaskContext.get().partitionId()]}

    def merge_partition_ids(left, right):
        return {"tasks": list({*left["tasks"], *right["tasks"]})}

    df = spark.range(300_000).selectExpr("0 AS key", "id")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_ids_df = apply_in_chunks(
            df,
            ["key"],
            get_partition_ids,
            merge_partition_ids,
            "tasks array<int>",
            ascending("id"),
        )
        assert len(partition_ids_df.first().tasks) == 8


def test_empty_input_returns_no_groups(letters):
    assert_rows_equal(concat_letters_per_group(letters.where("place < 0")), [])


def make_payment_history(days_late):
    return DataFrame(
        {"days_instalment": 0, "days_entry_payment": days_late}, dtype=float
    )


def test_null_payment_day_ends_late_run():
    run_stats = measure_runs(make_payment_history([1, 1, None, 1, 1, 1, 0, -1]))
    assert (
        run_stats["late_runs"],
        run_stats["longest_late_run"],
        run_stats["current_late_run"],
    ) == (2, 3, 2)


@settings(max_examples=200)
@given(*[st.lists(st.sampled_from([1, 1, 0, None]), min_size=1, max_size=6)] * 2)
def test_late_runs_are_independent_of_chunk_boundaries(newer, older):
    assert join_runs(
        measure_runs(make_payment_history(newer)),
        measure_runs(make_payment_history(older)),
    ) == measure_runs(make_payment_history(newer + older))
