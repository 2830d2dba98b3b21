"""Test embedding deduplication against brute-force cosine similarity, and the accuracy of binary code estimates."""

import numpy as np
import pytest

from creditloom.llm.binary_codes import Codes, encode, random_rotation
from creditloom.llm.embedding_dedup import find_near_duplicate_vectors
from creditloom.session import create_local_dataframe
from tests.llm.corpus import (
    collect_sorted_records,
    connected_components,
    with_clashing_columns,
)

FULL_SLICE = slice(None)


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosines(vectors, cosines, rng):
    """Return unit vectors with exactly the given cosine similarities to ``vectors``."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def encode_vectors(vectors, rng):
    rotated = vectors @ random_rotation(vectors.shape[1], rng)
    return Codes.unpack(
        encode(rotated, rng.random(rotated.shape)).tobytes(), vectors.shape[1]
    )


def test_estimates_are_unbiased_and_within_error_bound():
    rng = np.random.default_rng(0)
    pair = np.vstack(
        [np.eye(40)[:1], make_vectors_at_cosines(np.eye(40)[:1], np.array([0.95]), rng)]
    )
    trials = [encode_vectors(pair, rng) for _ in range(1500)]
    errors = np.array(
        [codes.estimates(FULL_SLICE, FULL_SLICE)[0, 1] - 0.95 for codes in trials]
    )
    z_scores = errors / [
        codes.deviations(FULL_SLICE, FULL_SLICE, 0.95)[0, 1] for codes in trials
    ]
    assert (
        abs(errors.mean()) < 0.003
        and 0.7 < z_scores.std() < 1.02
        and np.abs(z_scores).max() < 5
    )


def test_bounds_prune_nearly_all_unrelated_pairs():
    rng = np.random.default_rng(0)
    codes = encode_vectors(normalize(rng.standard_normal((500, 64))), rng)
    upper_bounds = codes.estimates(FULL_SLICE, FULL_SLICE) + 5 * codes.deviations(
        FULL_SLICE, FULL_SLICE, 0.95
    )
    assert np.triu(upper_bounds >= 0.95, 1).mean() < 1e-4


@pytest.mark.parametrize(
    ("dimension", "sample_size", "max_slice_rows"),
    [(3, 500, 60), (64, 1, 60), (100, 2048, 2048)],
)
def test_near_duplicates_match_brute_force(
    spark, dimension, sample_size, max_slice_rows
):
    rng = np.random.default_rng(dimension)
    base = normalize(rng.standard_normal((400, dimension)))
    borderline = make_vectors_at_cosines(base, rng.uniform(0.945, 0.955, 400), rng)
    dense_cluster = make_vectors_at_cosines(
        base[[0] * 300], rng.uniform(0.99, 1, 300), rng
    )
    vectors = np.vstack([base, 7 * borderline, dense_cluster, base[[1] * 100]]).astype(
        np.float32
    )
    adjacency = (
        normalize(vectors.astype(float)) @ normalize(vectors.astype(float)).T >= 0.95
    )
    component_ids = connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )

    df = create_local_dataframe(
        spark, list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>"
    )
    result_df = find_near_duplicate_vectors(
        df, miss_rate=1e-7, sample_size=sample_size, max_slice_rows=max_slice_rows
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in component_ids.items()
    ]
    assert sorted(result_df.collect()) == expected


def test_recall_at_threshold_with_default_settings(spark):
    rng = np.random.default_rng(0)
    base = normalize(rng.standard_normal((3000, 64)))
    vectors = np.vstack(
        [base, make_vectors_at_cosines(base, np.full(3000, 0.9501), rng)]
    )
    df = create_local_dataframe(
        spark, list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    assert find_near_duplicate_vectors(df).where("n_links = 1").count() >= 0.999 * 6000


def test_vectors_of_different_dimensions_form_separate_components(spark):
    vectors = [
        [1.0 + step, *[0.0] * n_zeros] for n_zeros in (1, 2) for step in range(5)
    ]
    df = create_local_dataframe(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<float>"
    )
    result_df = find_near_duplicate_vectors(df)
    assert [(row.n_links, row.component_id) for row in sorted(result_df.collect())] == [
        (4, 0)
    ] * 5 + [(4, 5)] * 5


def test_invalid_vectors_have_no_near_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [0.0, 2.0]),
        (23, [0.0, 2.0]),
    ]
    df = create_local_dataframe(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, (None, [3.0, 0.1])],
        "vec_id long, embedding array<double>",
    )
    actual = collect_sorted_records(
        find_near_duplicate_vectors(with_clashing_columns(df, "node", "kept", "code")),
        "vec_id",
    )
    assert [tuple(row.values()) for row in actual] == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[
            (20, 2, 20, True),
            (21, 2, 20, False),
            (22, 0, 22, True),
            (23, 1, 23, True),
            (23, 1, 23, True),
        ],
        (None, 2, 20, False),
    ]
    assert find_near_duplicate_vectors(df.limit(0)).count() == 0
