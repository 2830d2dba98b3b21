"""Metrics for how well a score separates defaults from non-defaults. Rows with a null score are ignored.

AUC, the area under the ROC curve, is the fraction of (default, non-default) pairs in which the default
scores higher. Ties count as 0.5, and AUC is null if either class is missing.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from creditloom.functions.names import Sql, quote
from creditloom.operators.columns import (
    alias_expressions,
    summarize,
    to_long,
    union_by_name,
)
from creditloom.operators.quantiles import approx_quantiles
from creditloom.operators.running import PRECEDING_TOTAL, GROUP_TOTAL, cumulative_counts
from creditloom.session import create_local_dataframe
from creditloom.sources.schemas import TARGET

# Adjacent quantiles enclose at most 1/500 of a class plus twice the sketch's rank error, or 0.004 in total.
_NUM_BINS = 500

_CLASS_CONDITIONS = {
    "_defaults": f"{TARGET} = 1 AND _score IS NOT NULL",
    "_others": f"{TARGET} = 0 AND _score IS NOT NULL",
}
_CLASS_COUNTS = {
    name: f"count_if({condition})" for name, condition in _CLASS_CONDITIONS.items()
}
_CLASS_TOTALS = {
    "defaults": "coalesce(sum(_defaults), 0)",
    "non_defaults": "coalesce(sum(_others), 0)",
}


def roc_auc(
    df: DataFrame, keys: Sequence[str], score: Sql, weight: Sql = "1"
) -> DataFrame:
    """Compute ``defaults``, ``non_defaults`` and the exact ``auc`` per key, from counts per distinct score.

    ``weight`` is a frequency weight: the number of identical observations each row represents.
    """
    scored_df = df.selectExpr(
        *map(quote, keys), TARGET, f"{score} AS _score", f"{weight} AS _copies"
    )
    count_exprs = {
        name: f"sum(if({condition}, _copies, 0))"
        for name, condition in _CLASS_CONDITIONS.items()
    }
    counts_df = cumulative_counts(scored_df, keys, "_score", count_exprs, "_others")
    return summarize(counts_df, keys, {**_CLASS_TOTALS, "auc": _auc_expr("0.5")})


def approx_auc(df: DataFrame, scores: Mapping[str, Sql]) -> DataFrame:
    """Estimate each named score's ``auc`` without ranking; ``auc_low`` and ``auc_high`` bound the true value.

    Rows are binned by quantiles of the non-default scores, with a separate bin for each quantile value.
    Pair order is unknown only within bins that hold several distinct scores. Those bins are small for
    any score distribution, so the bounds are at most 0.004 apart.
    """
    scored_df = df.selectExpr(
        TARGET,
        *alias_expressions(
            {name: f"double({sql}) + 0D" for name, sql in scores.items()}
        ),
    )
    probabilities = [step / _NUM_BINS for step in range(_NUM_BINS + 1)]
    quantile_exprs = (
        approx_quantiles(f"if({TARGET} = 0, {quote(name)}, NULL)", probabilities)
        for name in scores
    )
    (quantiles,) = scored_df.selectExpr(*quantile_exprs).collect()
    binned_df = Bucketizer(
        splitsArray=[_bin_edges(cut_points or [0.0]) for cut_points in quantiles],
        inputCols=list(scores),
        outputCols=[f"_band_{name}" for name in scores],
        handleInvalid="keep",
    ).transform(scored_df)

    struct_exprs = {
        name: f"struct({quote(name)} AS _score, int({quote(f'_band_{name}')}) AS _band)"
        for name in scores
    }
    long_df = to_long(
        binned_df, [TARGET], struct_exprs, "score_name", "_pair"
    ).selectExpr(TARGET, "score_name", "_pair.*")
    bin_counts_df = summarize(
        long_df,
        ["score_name", "_band"],
        {**_CLASS_COUNTS, "_tied": "min(_score) = max(_score)"},
    )
    cumulative_df = bin_counts_df.selectExpr(
        "*",
        f"sum(_others) OVER (PARTITION BY score_name ORDER BY _band) - _others AS {PRECEDING_TOTAL}",
    )
    score_names_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in scores], "score_name string"
    )
    auc_exprs = {
        "auc": _auc_expr("0.5"),
        "auc_low": _auc_expr("if(_tied, 0.5, 0)"),
        "auc_high": _auc_expr("if(_tied, 0.5, 1)"),
    }
    return summarize(
        union_by_name([score_names_df, cumulative_df]),
        ["score_name"],
        _CLASS_TOTALS | auc_exprs,
    )


def summarize_risk_bands(df: DataFrame, score: Sql, bands: int) -> DataFrame:
    """Summarize the outcomes of labelled rows in equal-frequency risk bands. Band 1 has the highest scores.

    Tied scores all go to the band of the first tied row, so a band may be oversized or missing.
    ``defaults_caught`` and ``others_refused`` are the cumulative fractions of defaults and non-defaults
    that would be rejected by declining this band and all riskier ones.
    """
    scored_df = df.selectExpr(TARGET, f"-({score}) AS _score").dropna()
    counts_df = cumulative_counts(
        scored_df, [], "_score", {**_CLASS_COUNTS, "_rows": "count(1)"}, "_rows"
    )
    agg_exprs = {
        "applicants": "sum(_rows)",
        "defaults": "sum(_defaults)",
        "min_score": "-max(_score)",
        "mean_score": "-sum(_score * _rows) / sum(_rows)",
        "default_rate": "sum(_defaults) / sum(_rows)",
    }
    bands_df = summarize(
        counts_df.selectExpr(
            "*", f"int({PRECEDING_TOTAL} * {bands} DIV {GROUP_TOTAL}) + 1 AS band"
        ),
        ["band"],
        agg_exprs,
    )
    rejection_rate_exprs = {
        name: f"try_divide(sum({count}) OVER (ORDER BY band), sum({count}) OVER ())"
        for name, count in {
            "defaults_caught": "defaults",
            "others_refused": "applicants - defaults",
        }.items()
    }
    return bands_df.selectExpr("*", *alias_expressions(rejection_rate_exprs))


def _auc_expr(tie_weight: Sql) -> Sql:
    concordant_pairs = (
        f"sum(_defaults * ({PRECEDING_TOTAL} + double({tie_weight}) * _others))"
    )
    return f"try_divide({concordant_pairs}, double(sum(_defaults)) * sum(_others))"


def _bin_edges(cut_points: Sequence[float]) -> list[float]:
    return np.unique(
        [-np.inf, *cut_points, *np.nextafter(cut_points, np.inf), np.inf]
    ).tolist()
