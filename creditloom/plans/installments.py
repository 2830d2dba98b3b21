"""Features of instalment payments. An instalment may have zero or more payments."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from creditloom.functions.arithmetic import clip_at_zero, days_between, safe_divide
from creditloom.functions.conditions import flag
from creditloom.functions.names import Sql
from creditloom.functions.ordering import BELOW_INT_MIN, pack_rank_and_id
from creditloom.operators.aggregate import (
    Segment,
    aggregate,
    build_segment_expressions,
    build_trailing_segments,
)
from creditloom.operators.columns import derive_columns, summarize
from creditloom.operators.group_statistics import (
    GroupStatistics,
    with_group_statistics,
    with_small_group_statistics,
)
from creditloom.operators.ordered import descending, compute_trend_slopes
from creditloom.operators.rollup import (
    ROWS,
    finalize_partials,
    partial_column_name,
    compute_partials,
)
from creditloom.operators.skew import transform_by_group_size, repartition_with_salt
from creditloom.sources.schemas import APPLICANT_ID, LOAN_ID

INSTALMENT_KEYS = (LOAN_ID, "num_instalment_number")
IS_PAID_LATE = "days_entry_payment > days_instalment"
TREND_WINDOWS = (12, 24, 60, 120)
# A payment flagged as late is significant if it covers more than this share of its instalment.
SIGNIFICANT_SHARE = 0.05

# The model's "late" features are based on days before due, so they actually flag early payments.
# Pass ``late_from=DAYS_PAST_DUE`` to flag payments made after the due date instead.
DAYS_BEFORE_DUE = "dbd"
DAYS_PAST_DUE = "dpd"

# Feature definitions: the aggregations applied to each payment column, per loan segment.
_AMOUNT_AND_TIMING_STATISTICS = {
    "amt_instalment": ["min", "max", "mean", "sum"],
    "amt_payment": ["min", "max", "mean", "sum"],
    "days_entry_payment": ["min", "max", "mean"],
    "dbd": ["max", "mean", "var"],
    "dpd": ["max", "mean", "var"],
    "dpd_15": ["mean"],
    "dpd_7": ["mean"],
}

OVERALL_SEGMENTS = [
    Segment(
        "ins_",
        {
            **_AMOUNT_AND_TIMING_STATISTICS,
            "late_payment": ["mean", "sum"],
            "late_payment_ratio": ["mean"],
            "paid_over": ["mean"],
            "payment_difference": ["mean"],
            "payment_ratio": ["mean"],
            "significant_late_payment": ["mean", "sum"],
            LOAN_ID: ["size", "nunique"],
        },
    )
]

RECENT_LOAN_SEGMENTS = build_trailing_segments(
    "ins_{months}m_",
    {
        **_AMOUNT_AND_TIMING_STATISTICS,
        "late_payment": ["mean"],
        "late_payment_ratio": ["mean"],
        "payment_difference": ["mean"],
        "payment_ratio": ["mean"],
        "significant_late_payment": ["mean"],
        LOAN_ID: ["size"],
    },
    day="loan_last_due",
    months=(36, 60),
)

_LAST_LOAN_SEGMENT = Segment(
    "last_loan_",
    {
        "dpd": ["sum", "mean", "max", "std"],
        "late_payment": ["count", "mean"],
        "paid_over_amount": ["sum", "mean", "max", "min", "std"],
        "paid_over": ["count", "mean"],
    },
)

# An applicant's latest loan is the one with the latest due date; ties are broken by the highest loan ID.
_LOAN_RECENCY = pack_rank_and_id(
    f"coalesce(max(days_instalment), {BELOW_INT_MIN})", LOAN_ID
)
_LAST_LOAN_AGGS = {
    name: f"max_by({name}, recency)" for name in _LAST_LOAN_SEGMENT.names
}

AddStatisticsFunc = Callable[[DataFrame, Sequence[str], GroupStatistics], DataFrame]


def latest_first_order() -> list[Column]:
    """Return a descending sort order by due date, with tie-breakers so that only identical rows tie."""
    return descending(
        "days_instalment",
        *INSTALMENT_KEYS,
        "days_entry_payment",
        "amt_payment",
        "amt_instalment",
    )


def with_lateness_metrics(
    payments: DataFrame, late_from: str = DAYS_BEFORE_DUE
) -> DataFrame:
    """Add row-level lateness and overpayment metrics. Supports streaming DataFrames."""
    if late_from not in (DAYS_BEFORE_DUE, DAYS_PAST_DUE):
        raise ValueError(
            f"late_from must be {DAYS_BEFORE_DUE!r} or {DAYS_PAST_DUE!r}, not {late_from!r}"
        )
    day_exprs = {
        DAYS_PAST_DUE: clip_at_zero(
            days_between("days_instalment", "days_entry_payment")
        ),
        DAYS_BEFORE_DUE: clip_at_zero(
            days_between("days_entry_payment", "days_instalment")
        ),
    }
    is_late = f"{day_exprs[late_from]} > 0"
    paid_share = safe_divide("amt_payment", "amt_instalment")
    return derive_columns(
        payments,
        {
            "paid_over_amount": "amt_payment - amt_instalment",
            "paid_over": flag("amt_payment > amt_instalment"),
            **day_exprs,
            "late_payment": flag(is_late),
            "instalment_payment_ratio": paid_share,
            "late_payment_ratio": flag(is_late, paid_share),
            "significant_late_payment": flag(
                f"{is_late} AND {paid_share} > {SIGNIFICANT_SHARE}"
            ),
            **{
                f"dpd_{threshold}": flag(f"{day_exprs[DAYS_PAST_DUE]} >= {threshold}")
                for threshold in (7, 15)
            },
        },
    )


def with_payment_metrics(
    payments: DataFrame, late_from: str = DAYS_BEFORE_DUE
) -> DataFrame:
    """Add the total paid per instalment, the shortfall and lateness metrics to each payment."""
    return with_lateness_metrics(
        _transform_per_loan(payments, _with_instalment_totals), late_from
    )


def aggregate_by_loan(
    payments: DataFrame, segments: Sequence[Segment], late_from: str = DAYS_BEFORE_DUE
) -> DataFrame:
    """Aggregate payments per loan, then per applicant. Segment conditions may use ``loan_last_due``."""
    return finalize_partials(
        _compute_loan_partials(payments, segments, late_from),
        [APPLICANT_ID],
        segments,
        unique=[LOAN_ID],
    )


def build_trend_features(
    payments: DataFrame, spans: Sequence[int] = TREND_WINDOWS
) -> DataFrame:
    """Fit days-past-due and overpayment trends over recent payments, newest first: a positive slope means a decrease."""
    trend_specs = {
        f"{span}_trend_{column}": (column, span)
        for span in spans
        for column in ("dpd", "paid_over_amount")
    }
    return compute_trend_slopes(
        with_lateness_metrics(payments),
        [APPLICANT_ID],
        latest_first_order(),
        trend_specs,
    )


def build_last_loan_features(
    payments: DataFrame, late_from: str = DAYS_BEFORE_DUE
) -> DataFrame:
    """Aggregate lateness and overpayment metrics for the loan with each applicant's latest instalment."""
    metrics_df = with_lateness_metrics(payments, late_from)
    loans = summarize(
        metrics_df, [APPLICANT_ID, LOAN_ID], _last_loan_expressions(metrics_df)
    )
    return summarize(loans, [APPLICANT_ID], _LAST_LOAN_AGGS)


def build_past_due_features(payments: DataFrame) -> DataFrame:
    """Build the late-payment features with lateness measured as days past due."""
    aggregations = {
        LOAN_ID: ["size"],
        "late_payment": ["sum", "mean"],
        "significant_late_payment": ["sum", "mean"],
        "late_payment_ratio": ["mean"],
    }
    aggregated_df = aggregate(
        with_lateness_metrics(payments, DAYS_PAST_DUE),
        [APPLICANT_ID],
        [Segment("", aggregations)],
    )
    return aggregated_df.withColumnRenamed(f"{LOAN_ID}_size", "payments")


def loan_parts(payments: DataFrame, late_from: str = DAYS_BEFORE_DUE) -> DataFrame:
    """Compute the partial aggregates needed for the features and loan totals, one row per applicant and loan."""
    return _compute_loan_partials(
        payments, [*OVERALL_SEGMENTS, *RECENT_LOAN_SEGMENTS], late_from
    )


def compute_loan_totals(payments: DataFrame) -> DataFrame:
    """Compute billed and paid totals and a paid-late flag per loan, from raw payments or :func:`loan_parts` output."""
    billed_column = "amt_instalment"
    paid_column = "amt_payment"
    is_late = IS_PAID_LATE
    if ROWS in payments.columns:
        billed_column = partial_column_name(billed_column, "sum")
        paid_column = partial_column_name(paid_column, "sum")
        is_late = f"{partial_column_name('dpd', 'max')} > 0"
    aggregations = {
        "amt_instalment": f"coalesce(sum({billed_column}), 0)",
        "amt_payment": f"coalesce(sum({paid_column}), 0)",
        "was_paid_late": f"bool_or({is_late})",
    }
    return summarize(payments, [LOAN_ID], aggregations)


def features(
    payments: DataFrame,
    late_from: str = DAYS_BEFORE_DUE,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Build all 100 repayment features per applicant with a payment row. Pass ``parts`` to reuse stored partials."""
    source_df = payments if parts is None else parts
    parts = loan_parts(payments, late_from) if parts is None else parts
    repartitioned_df = repartition_with_salt(parts, [APPLICANT_ID], LOAN_ID, source_df)
    aggregated_df = finalize_partials(
        repartitioned_df,
        [APPLICANT_ID],
        [*OVERALL_SEGMENTS, *RECENT_LOAN_SEGMENTS],
        _LAST_LOAN_AGGS,
        unique=[LOAN_ID],
    )
    return aggregated_df.join(build_trend_features(payments), APPLICANT_ID, "left")


def _transform_per_loan(
    payments: DataFrame, transform: Callable[[DataFrame, AddStatisticsFunc], DataFrame]
) -> DataFrame:
    """Apply a transform whose grouping keys all include the loan ID. Uses a single shuffle, except for hot keys."""
    return transform_by_group_size(
        payments,
        [LOAN_ID],
        ordinary=lambda df: transform(
            df.repartition(LOAN_ID), with_small_group_statistics
        ),
        hot=lambda df: transform(df, with_group_statistics),
    )


def _with_instalment_totals(
    payments: DataFrame, attach: AddStatisticsFunc
) -> DataFrame:
    totals_df = attach(
        payments, INSTALMENT_KEYS, {"amt_payment_grouped": ("amt_payment", "sum")}
    )
    shortfall_exprs = {
        "payment_difference": "amt_instalment - amt_payment_grouped",
        "payment_ratio": safe_divide("amt_instalment", "amt_payment_grouped"),
    }
    return derive_columns(totals_df, shortfall_exprs)


def _compute_loan_partials(
    payments: DataFrame, segments: Sequence[Segment], late_from: str
) -> DataFrame:
    """Compute partials per applicant and loan. ``loan_last_due`` is the loan's latest due date across all applicants."""

    def aggregate_payments(df: DataFrame, attach: AddStatisticsFunc) -> DataFrame:
        metrics_df = with_lateness_metrics(
            _with_instalment_totals(df, attach), late_from
        )
        extra_aggs = {
            "last_due": "max(days_instalment)",
            **_last_loan_expressions(metrics_df),
        }
        partials = compute_partials(
            metrics_df, [APPLICANT_ID, LOAN_ID], segments, extra_aggs
        )
        return attach(partials, [LOAN_ID], {"loan_last_due": ("last_due", "max")})

    return _transform_per_loan(payments, aggregate_payments)


def _last_loan_expressions(metrics_df: DataFrame) -> dict[str, Sql]:
    return {
        "recency": _LOAN_RECENCY,
        **build_segment_expressions(metrics_df, _LAST_LOAN_SEGMENT),
    }
