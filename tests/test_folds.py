"""Tests for shuffled and stratified k-fold assignment."""

from collections import Counter
from itertools import pairwise

import pytest

from creditloom.jobs.modelling import kfold_assign, stratified_kfold_assign
from creditloom.model.folds import HOLDOUT_FOLD, Folds, assign_random_positions
from creditloom.session import create_local_dataframe
from tests.support import collect_sorted_rows, get_sample_data_dir


def make_labelled_df(spark, num_negatives, num_positives):
    rows = [
        (2**62 - key, int(key < num_positives))
        for key in range(num_negatives + num_positives)
    ]
    return create_local_dataframe(spark, rows, "sk_id_curr bigint, target int")


def collect_fold_assignments(df, **options):
    return collect_sorted_rows(Folds.of(df, **options).assign(df))


def assert_folds_balanced(rows):
    sizes = Counter(fold for _, _, fold in rows)
    assert set(sizes) <= set(range(1, 11))
    assert (
        max(sizes[fold] for fold in range(1, 11))
        - min(sizes[fold] for fold in range(1, 11))
        <= 1
    )


@pytest.mark.parametrize(
    ("others", "defaults"), [(0, 0), (1, 0), (3, 4), (17, 8), (40, 10), (995, 116)]
)
def test_fold_sizes_differ_by_at_most_one(spark, others, defaults):
    df = make_labelled_df(spark, others, defaults)
    assert_folds_balanced(collect_fold_assignments(df))
    stratified = collect_fold_assignments(df, stratify=True)
    assert len(stratified) == others + defaults
    for targets in ({0}, {1}, {0, 1}):
        assert_folds_balanced([row for row in stratified if row[1] in targets])


@pytest.mark.parametrize("stratify", [False, True])
def test_folds_depend_on_seed_not_partitioning(spark, stratify):
    df = make_labelled_df(spark, 200, 30)
    assert collect_fold_assignments(
        df.repartition(7), stratify=stratify
    ) == collect_fold_assignments(df, stratify=stratify)
    assert collect_fold_assignments(
        df, seed=1, stratify=stratify
    ) != collect_fold_assignments(df, stratify=stratify)


@pytest.mark.parametrize("job", [kfold_assign, stratified_kfold_assign])
def test_adjacent_ids_share_fold_at_chance_rate(spark, job):
    rows = collect_sorted_rows(job(spark, get_sample_data_dir("sf0.1")))
    assert_folds_balanced(rows)
    assert (
        0.07
        < sum(left[2] == right[2] for left, right in pairwise(rows)) / len(rows)
        < 0.13
    )


def test_holdout_fold_size_is_rounded_up(spark):
    assert (
        sum(
            fold == HOLDOUT_FOLD
            for _, _, fold in collect_fold_assignments(make_labelled_df(spark, 20, 1))
        )
        == 3
    )


def test_unlabelled_rows_get_null_fold(spark):
    unlabelled_df = create_local_dataframe(
        spark, [(5, None)], "sk_id_curr bigint, target int"
    )
    assert collect_sorted_rows(
        Folds.of(make_labelled_df(spark, 20, 1)).assign(unlabelled_df)
    ) == [(5, None, None)]


def test_random_positions_are_a_permutation(spark):
    positions = [
        position
        for _, position in collect_sorted_rows(
            assign_random_positions(make_labelled_df(spark, 300, 0), seed=3)
        )
    ]
    assert sorted(positions) == list(range(300)) != positions
