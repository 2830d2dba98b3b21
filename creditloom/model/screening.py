"""Univariate, model-free predictor screening in a single pass over the feature table."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.batches import iter_non_null_by_column, pack_array
from creditloom.functions.names import Sql, quote
from creditloom.operators.columns import alias_expressions, summarize
from creditloom.session import create_local_dataframe
from creditloom.sources.schemas import TARGET

DEFAULT_NUM_BINS = 10

# Numeric values are first counted in log-scale buckets about 0.5% wide. This avoids an extra pass to find
# their range, and doubles can occupy only about 500,000 buckets regardless of the row count.
_BUCKETS_PER_DOUBLING = 128
_LABEL_CONDITIONS = {
    "defaults": f"{TARGET} <=> 1",
    "others": f"{TARGET} <=> 0",
    "unlabelled": f"{TARGET} IS NULL",
}
_COUNTS = ("rows", *_LABEL_CONDITIONS)


def screen_predictors(
    features_df: DataFrame,
    names: Sequence[str],
    categorical: Sequence[str],
    num_bins: int = DEFAULT_NUM_BINS,
) -> DataFrame:
    """Compute each predictor's ``null_share``, ``infinite_share``, ``information_value`` and ``stability_index``.

    Numeric predictors get up to ``num_bins`` approximate quantile bins, categorical predictors get one
    bin per code, and nulls get a separate bin. Information value compares the distributions of defaults
    and non-defaults: below 0.02 is not predictive, above 0.3 is strong. The population stability index
    compares labelled and unlabelled applicants: above 0.25 indicates drift. Each metric is null if
    either of its populations is empty.
    """
    numeric_columns = [name for name in names if name not in categorical]
    columns = [*numeric_columns, *(name for name in names if name in categorical)]
    values_df = features_df.selectExpr(
        f"{pack_array(map(quote, columns))} AS _values",
        *alias_expressions(_LABEL_CONDITIONS),
    )
    schema = ", ".join(
        ["_position int, _cell double", *(f"{count} bigint" for count in _COUNTS)]
    )
    buckets_df = summarize(
        values_df.mapInArrow(
            lambda batches: _count_by_bucket(
                batches, len(columns), len(numeric_columns)
            ),
            schema,
        ),
        ["_position", "_cell"],
        {count: f"sum({count})" for count in _COUNTS},
    )
    is_numeric = f"_position < {len(numeric_columns)}"
    non_null_count = "sum(if(_cell IS NULL, 0, rows))"
    midrank = (
        f"{non_null_count} OVER (PARTITION BY _position ORDER BY _cell) - rows / 2"
    )
    quantile_bin = f"floor(({midrank}) * {num_bins} / {non_null_count} OVER (PARTITION BY _position))"
    binned_df = summarize(
        buckets_df.selectExpr(
            "*",
            f"if({is_numeric} AND _cell IS NOT NULL, {quantile_bin}, _cell) AS _bin",
        ),
        ["_position", "_bin"],
        {
            "infinite": "sum(if(abs(_cell) = double('inf'), rows, 0))",
            **{count: f"sum({count})" for count in _COUNTS},
        },
    )
    terms = {
        "information_value": _divergence_term("defaults", "others"),
        "stability_index": _divergence_term("defaults + others", "unlabelled"),
    }
    metric_exprs = {
        "null_share": "sum(if(_bin IS NULL, rows, 0)) / sum(rows)",
        "infinite_share": "sum(infinite) / sum(rows)",
        **{name: f"sum({name})" for name in terms},
    }
    metrics_df = summarize(
        binned_df.selectExpr("*", *alias_expressions(terms)),
        ["_position"],
        metric_exprs,
    )
    names_df = create_local_dataframe(
        features_df.sparkSession,
        list(enumerate(columns)),
        "_position int, feature string",
    )
    return names_df.join(metrics_df, "_position", "left").drop("_position")


def _count_by_bucket(
    batches: Iterable[pa.RecordBatch], num_columns: int, num_numeric: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's ``_COUNTS`` per predictor and non-empty bucket.

    The first ``num_numeric`` predictors use log-scale buckets; the rest are bucketed by category code.
    """
    for batch in batches:
        masks = np.array(
            [
                np.ones(len(batch), bool),
                *(batch[group].to_numpy(False) for group in _LABEL_CONDITIONS),
            ]
        )
        totals = masks.sum(axis=1)
        for position, (non_null, values) in enumerate(
            iter_non_null_by_column(batch["_values"], num_columns)
        ):
            buckets = _to_log_bucket(values) if position < num_numeric else values
            unique_buckets, bucket_sizes = np.unique(buckets, return_counts=True)
            # The last column holds the null counts.
            counts = np.zeros((len(_COUNTS), len(unique_buckets) + 1), np.int64)
            counts[0, :-1] = bucket_sizes
            for group_counts, mask in zip(counts[1:], masks[1:]):
                group_buckets, bucket_sizes = np.unique(
                    buckets[mask[non_null]], return_counts=True
                )
                group_counts[np.searchsorted(unique_buckets, group_buckets)] = (
                    bucket_sizes
                )
            counts[:, -1] = totals - counts.sum(axis=1)
            keys = pa.concat_arrays(
                [pa.array(unique_buckets), pa.nulls(1, pa.float64())]
            )
            arrays = [np.full(len(keys), position, np.int32), keys, *counts]
            yield pa.record_batch(arrays, names=["_position", "_cell", *_COUNTS])[
                : np.count_nonzero(counts[0])
            ]


def _to_log_bucket(values: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", over="ignore"):
        return np.sign(values) * np.exp2(
            np.rint(np.log2(np.abs(values)) * _BUCKETS_PER_DOUBLING)
            / _BUCKETS_PER_DOUBLING
        )


def _divergence_term(p_count: Sql, q_count: Sql) -> Sql:
    """Build one bin's term of the symmetric KL divergence from two counts. Zero counts are smoothed to 0.5."""
    p, q = (
        f"try_divide(greatest({count}, 0.5D), sum({count}) OVER (PARTITION BY _position))"
        for count in (p_count, q_count)
    )
    return f"({p} - {q}) * ln({p} / {q})"
