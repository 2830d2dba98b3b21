"""Detect redundant features using pairwise Pearson correlation.

Each pair is compared over the rows where both values are finite. The first pass computes sums for all pairs with a
few matrix products per batch. It is fast but loses precision on low-variance columns, so it only prunes candidates.
The second pass computes mean-centered sums for the remaining pairs. Tasks emit one row of sums per pair.
In both passes, columns with the same missing-value mask in a batch share the work that depends only on that mask.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.batches import pack_array, unpack_to_matrix
from creditloom.functions.names import quote
from creditloom.operators.columns import derive_columns, summarize
from creditloom.session import create_local_dataframe

MIN_ROWS = 30
MIN_CORRELATION = 0.95

_SUMS = ("n", "x", "y", "xx", "yy", "xy")
_BOUNDS = {"low_x": "min", "low_y": "min", "high_x": "max", "high_y": "max"}
_CENTERED_SUMS = {
    "spread_x": "xx - x * x / n",
    "spread_y": "yy - y * y / n",
    "together": "xy - x * y / n",
}
# A centered sum of squares below this fraction of the raw one has lost too much precision to rule a pair out.
_CANCELLATION_TOLERANCE = 1e-8
_CORRELATION_TOLERANCE = 1e-3
# A column is treated as constant if its range is within this relative or absolute tolerance.
_CONSTANT_TOLERANCE = 1e-9
# Small enough for a chunk's values to fit in the CPU cache.
_PAIRS_PER_CHUNK = 4


def find_correlated_pairs(
    df: DataFrame,
    labels: Mapping[str, str],
    min_rows: int = MIN_ROWS,
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Return ``feature_a``, ``feature_b``, ``rows`` and Pearson ``correlation`` for pairs that meet both thresholds.

    ``labels`` maps each column to its name in the result, where ``feature_a`` sorts before ``feature_b``.
    A pair is excluded if either column is constant over the rows where both are finite.
    """
    columns = sorted(labels, key=labels.get)
    values_df = df.selectExpr(f"{pack_array(map(quote, columns))} AS _values")
    sum_exprs = {name: f"sum({name})" for name in _SUMS}

    raw_sums_df = summarize(
        values_df.mapInArrow(_compute_pairwise_sums, _pair_schema(_SUMS)),
        ["a", "b"],
        sum_exprs,
    )
    is_imprecise = f"spread_x <= {_CANCELLATION_TOLERANCE} * xx OR spread_y <= {_CANCELLATION_TOLERANCE} * yy"
    may_correlate = f"abs(together) >= {min_correlation - _CORRELATION_TOLERANCE} * sqrt(spread_x) * sqrt(spread_y)"
    candidates_df = derive_columns(raw_sums_df, _CENTERED_SUMS).where(
        f"n >= {min_rows} AND xx > 0 AND yy > 0 AND ({is_imprecise} OR {may_correlate})"
    )
    pairs = candidates_df.selectExpr(
        "a", "b", "x / n AS mean_x", "y / n AS mean_y"
    ).toArrow()

    partials_df = values_df.mapInArrow(
        lambda batches: _compute_centered_sums(batches, pairs),
        _pair_schema([*_SUMS, *_BOUNDS]),
    )
    stats_df = summarize(
        partials_df,
        ["a", "b"],
        sum_exprs | {name: f"{agg}({name})" for name, agg in _BOUNDS.items()},
    )
    non_constant = (
        f"high_{s} - low_{s} > {_CONSTANT_TOLERANCE} * greatest(1, abs(low_{s}), abs(high_{s}))"
        for s in "xy"
    )
    correlation = (
        "greatest(-1, least(1, try_divide(together, sqrt(spread_x) * sqrt(spread_y))))"
    )
    pairs_df = derive_columns(
        derive_columns(stats_df, _CENTERED_SUMS).where(" AND ".join(non_constant)),
        {"correlation": correlation},
    )
    for side in "ab":
        names = list(enumerate(map(labels.get, columns)))
        pairs_df = pairs_df.join(
            create_local_dataframe(
                df.sparkSession, names, f"{side} bigint, feature_{side} string"
            ),
            side,
        )
    correlated_df = pairs_df.where(f"abs(correlation) >= {min_correlation}")
    return correlated_df.selectExpr(
        "feature_a", "feature_b", "bigint(n) AS rows", "correlation"
    )


def _pair_schema(names: Iterable[str]) -> str:
    return ", ".join(["a bigint, b bigint", *(f"{name} double" for name in names)])


def _to_transposed_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield each non-empty batch as a matrix with one row per feature."""
    for batch in filter(len, batches):
        yield unpack_to_matrix(batch["_values"], len(batch["_values"][0])).T.copy()


def _find_unique_masks(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows of a boolean matrix and each input row's index among them."""
    first_seen: dict[bytes, int] = {}
    first_indices = [
        first_seen.setdefault(mask.tobytes(), i)
        for i, mask in enumerate(np.packbits(masks, axis=1))
    ]
    unique_indices, mask_ids = np.unique(
        np.array(first_indices, int), return_inverse=True
    )
    return masks[unique_indices], mask_ids


def _compute_pairwise_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    products = 0
    for matrix in _to_transposed_matrices(batches):
        is_finite = np.isfinite(matrix)
        masks, mask_ids = _find_unique_masks(is_finite)
        indicators = masks.astype(float)
        filled = np.where(is_finite, matrix, 0)
        sums_by_mask = [
            (indicators @ indicators.T)[mask_ids],
            filled @ indicators.T,
            filled**2 @ indicators.T,
        ]
        products = products + np.stack(
            [*(sums[:, mask_ids] for sums in sums_by_mask), filled @ filled.T]
        )
    if np.ndim(products):
        counts, sums, squares, cross_products = products
        a, b = np.nonzero(np.triu(counts, 1))
        stats = [
            counts[a, b],
            sums[a, b],
            sums[b, a],
            squares[a, b],
            squares[b, a],
            cross_products[a, b],
        ]
        yield pa.record_batch([a, b, *stats], names=["a", "b", *_SUMS])


def _compute_centered_sums(
    batches: Iterable[pa.RecordBatch], pairs: pa.Table
) -> Iterator[pa.RecordBatch]:
    a, b, mean_x, mean_y = (column.to_numpy() for column in pairs.columns)
    for matrix in _to_transposed_matrices(batches):
        stats = np.zeros((len(_SUMS) + len(_BOUNDS), len(pairs)))
        for pair_indices, row_indices in _iter_pairwise_complete_rows(matrix, a, b):
            raw_x, raw_y = (
                matrix[side[pair_indices]].take(row_indices, axis=1) for side in (a, b)
            )
            x, y = (
                raw_x - mean_x[pair_indices, None],
                raw_y - mean_y[pair_indices, None],
            )
            sums = [
                np.full(len(pair_indices), len(row_indices)),
                *(terms.sum(axis=1) for terms in (x, y, x * x, y * y, x * y)),
            ]
            stats[:, pair_indices] = [
                *sums,
                *(
                    agg(side, axis=1)
                    for agg in (np.min, np.max)
                    for side in (raw_x, raw_y)
                ),
            ]
        yield pa.record_batch(
            [a, b, *stats], names=["a", "b", *_SUMS, *_BOUNDS]
        ).filter(stats[0] > 0)


def _iter_pairwise_complete_rows(
    matrix: np.ndarray, a: np.ndarray, b: np.ndarray
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield chunks of pair indices with the row indices where both values are finite, skipping pairs with none."""
    masks, mask_ids = _find_unique_masks(np.isfinite(matrix))
    pairs_by_masks = defaultdict(list)
    for pair_index, mask_pair in enumerate(zip(mask_ids[a], mask_ids[b])):
        pairs_by_masks[mask_pair].append(pair_index)
    for (mask_id_a, mask_id_b), pair_indices in pairs_by_masks.items():
        if len(row_indices := np.flatnonzero(masks[mask_id_a] & masks[mask_id_b])):
            for start in range(0, len(pair_indices), _PAIRS_PER_CHUNK):
                yield pair_indices[start : start + _PAIRS_PER_CHUNK], row_indices
