"""Features of applicants' loans with other lenders, as reported by the credit bureau."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.functions.arithmetic import days_between, safe_divide
from creditloom.functions.conditions import null_safe_equals
from creditloom.functions.names import Sql
from creditloom.functions.ordering import ABOVE_INT_MAX, pack_rank_and_id
from creditloom.operators.aggregate import Segment, aggregate, build_trailing_segments
from creditloom.operators.columns import derive_columns, alias_expressions
from creditloom.operators.encode import build_indicator_expressions, build_indicators
from creditloom.operators.group_statistics import with_group_statistics
from creditloom.operators.skew import repartition_with_salt
from creditloom.session import run_actions_concurrently
from creditloom.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID
from creditloom.storage import materialize

# Monthly statuses: 0 is current, 1 to 5 are increasingly overdue, C is closed and X is unknown.
MONTH_STATUSES = ("0", "1", "2", "3", "4", "5", "C", "X")
OVERDUE_STATUSES = ("1", "2", "3", "4", "5")

# The main credit types, keyed by the short name used in feature column names.
CREDIT_TYPES = {
    "consumer": "Consumer credit",
    "credit": "Credit card",
    "mortgage": "Mortgage",
    "car": "Car loan",
    "microloan": "Microloan",
}
_CATEGORIES = {
    "credit_active": ["Active", "Closed", "Sold"],
    "credit_type": sorted(CREDIT_TYPES.values()),
}
_INDICATORS = build_indicator_expressions(build_indicators(_CATEGORIES))

IS_ACTIVE = null_safe_equals("credit_active", "Active")

LOAN_METRICS: dict[str, Sql] = {
    "credit_duration": days_between("days_credit", "days_credit_enddate"),
    "enddate_dif": days_between("days_enddate_fact", "days_credit_enddate"),
    # Despite the name, this is credit divided by debt, so it increases as the loan is paid off.
    "debt_percentage": safe_divide("amt_credit_sum", "amt_credit_sum_debt"),
    "debt_credit_diff": "amt_credit_sum - amt_credit_sum_debt",
    "credit_to_annuity_ratio": safe_divide("amt_credit_sum", "amt_annuity"),
}

LOAN_LENGTH_MEANS = {
    f"ll_{column}": (column, "mean")
    for column in (
        "amt_credit_max_overdue",
        "amt_credit_sum_overdue",
        "amt_credit_sum",
        "amt_credit_sum_debt",
        "debt_percentage",
        "debt_credit_diff",
        "status_0",
        "status_12345",
    )
}

# Feature definitions: the aggregations applied to each loan column, per loan segment.
OVERALL_SEGMENTS = [
    Segment(
        "bureau_",
        {
            "amt_annuity": ["mean"],
            "amt_credit_max_overdue": ["max", "mean"],
            "amt_credit_sum": ["max", "mean", "sum"],
            "amt_credit_sum_debt": ["max", "mean", "sum"],
            "amt_credit_sum_overdue": ["max", "mean", "sum"],
            **{name: ["mean"] for name in _INDICATORS},
            "days_credit": ["min", "max", "mean"],
            "days_credit_enddate": ["min", "max"],
            "debt_credit_diff": ["mean", "sum"],
            "ll_amt_credit_sum_overdue": ["mean"],
            "ll_debt_credit_diff": ["mean"],
            "ll_status_12345": ["mean"],
            "months_balance_mean": ["mean", "var"],
            "months_balance_size": ["mean", "sum"],
            BUREAU_LOAN_ID: ["nunique"],
            **{
                f"status_{status}": ["mean"] for status in ("0", "1", "12345", "c", "x")
            },
        },
    )
]

STATUS_SEGMENTS = [
    Segment(
        "bureau_active_",
        {
            "amt_credit_max_overdue": ["max", "mean"],
            "amt_credit_sum": ["max", "sum"],
            "amt_credit_sum_debt": ["mean", "sum"],
            "amt_credit_sum_overdue": ["max", "mean"],
            "credit_to_annuity_ratio": ["mean"],
            "days_credit": ["max", "mean"],
            "days_credit_enddate": ["min", "max"],
            "days_credit_update": ["min", "mean"],
            "debt_credit_diff": ["mean"],
            "debt_percentage": ["mean"],
            "months_balance_mean": ["mean", "var"],
            "months_balance_size": ["mean", "sum"],
        },
        IS_ACTIVE,
    ),
    Segment(
        "bureau_closed_",
        {
            "amt_credit_max_overdue": ["max", "mean"],
            "amt_credit_sum": ["max", "mean", "sum"],
            "amt_credit_sum_debt": ["max", "sum"],
            "amt_credit_sum_overdue": ["mean"],
            "days_credit": ["max", "var"],
            "days_credit_enddate": ["max"],
            "days_credit_update": ["max"],
            "enddate_dif": ["mean"],
            "status_12345": ["mean"],
        },
        null_safe_equals("credit_active", "Closed"),
    ),
]

LOAN_TYPE_SEGMENTS = [
    Segment(
        f"bureau_{short_name}_",
        {
            "amt_credit_max_overdue": ["max", "mean"],
            "amt_credit_sum": ["max", "mean"],
            "amt_credit_sum_debt": ["max", "mean"],
            "days_credit": ["max", "mean"],
            "days_credit_enddate": ["max"],
            "debt_credit_diff": ["mean"],
            "debt_percentage": ["mean"],
        },
        null_safe_equals("credit_type", credit_type),
    )
    for short_name, credit_type in CREDIT_TYPES.items()
]

RECENT_SEGMENTS = build_trailing_segments(
    "bureau_last{months}m_",
    {
        "amt_credit_max_overdue": ["max", "mean"],
        "amt_credit_sum": ["max", "sum"],
        "amt_credit_sum_debt": ["mean", "sum"],
        "amt_credit_sum_overdue": ["mean"],
        "debt_credit_diff": ["mean"],
        "debt_percentage": ["mean"],
        "status_0": ["mean"],
        "status_12345": ["mean"],
    },
    day="days_credit",
    months=(6, 12),
)

_COMPARED_OVERALL, _OWN_OVERALL = OVERALL_SEGMENTS[0].split(LOAN_LENGTH_MEANS)
_HAS_APPLICANT = f"{APPLICANT_ID} IS NOT NULL"

# A loan with a null days_credit ranks as the most recent; ties are broken by the highest loan ID.
_RECENCY = pack_rank_and_id(f"coalesce(days_credit, {ABOVE_INT_MAX})", BUREAU_LOAN_ID)
LAST_OVERDUE = {
    "amt_credit_max_overdue": f"max_by(amt_credit_max_overdue, if(amt_credit_max_overdue IS NULL, NULL, {_RECENCY}))"
}

_DEBT_OVER_CREDIT = {
    f"{prefix}debt_over_credit": safe_divide(
        f"{prefix}amt_credit_sum_debt_sum", f"{prefix}amt_credit_sum_sum"
    )
    for prefix in ("bureau_", "bureau_active_")
}


def aggregate_balances(balance: DataFrame) -> DataFrame:
    """Aggregate monthly balances to one row per loan. Unrecognized statuses count only in the share denominators."""
    status_shares = {
        f"status_{code.lower()}": f"count_if({null_safe_equals('status', code)}) / count(1)"
        for code in MONTH_STATUSES
    }
    months_segment = Segment("", {"months_balance": ["min", "max", "mean", "size"]})
    aggregated_df = aggregate(
        balance, [BUREAU_LOAN_ID], [months_segment], status_shares
    )
    return aggregated_df.selectExpr(
        BUREAU_LOAN_ID, *status_shares, *months_segment.names
    )


def build_loan_metrics(
    bureau: DataFrame, balance: DataFrame | None = None
) -> DataFrame:
    """Add derived metrics to each bureau loan, including monthly balance metrics if ``balance`` is provided."""
    if balance is not None:
        bureau = bureau.join(_build_balance_metrics(balance), BUREAU_LOAN_ID, "left")
    return derive_columns(bureau, LOAN_METRICS | _INDICATORS)


def reported_loans(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Apply :func:`build_loan_metrics` after a full outer join. Loans only in ``balance`` have a null applicant ID."""
    return build_loan_metrics(
        bureau.join(_build_balance_metrics(balance), BUREAU_LOAN_ID, "full")
    )


def with_loan_length_means(loans: DataFrame) -> DataFrame:
    """Add group means by loan length (number of monthly balance records), computed across all applicants."""
    return with_group_statistics(loans, ["months_balance_size"], LOAN_LENGTH_MEANS)


def aggregate_per_applicant(
    loans: DataFrame,
    segments: Sequence[Segment],
    extra_aggs: Mapping[str, Sql] | None = None,
) -> DataFrame:
    """Aggregate loans per applicant, computing all segments in a single pass."""
    return aggregate(
        loans, [APPLICANT_ID], segments, extra_aggs, unique=[BUREAU_LOAN_ID]
    )


def build_applicant_features(materialized_loans: DataFrame) -> DataFrame:
    """Build the 152 bureau features that depend only on an applicant's own loans."""
    applicant_loans = materialized_loans.where(_HAS_APPLICANT)
    repartitioned_df = repartition_with_salt(
        applicant_loans, [APPLICANT_ID], BUREAU_LOAN_ID, applicant_loans
    )
    segments = [_OWN_OVERALL, *STATUS_SEGMENTS, *LOAN_TYPE_SEGMENTS, *RECENT_SEGMENTS]
    return derive_columns(
        aggregate_per_applicant(repartitioned_df, segments, LAST_OVERDUE),
        _DEBT_OVER_CREDIT,
    )


def build_loan_length_features(materialized_loans: DataFrame) -> DataFrame:
    """Build the three bureau features based on loan-length group means across all applicants."""
    return aggregate_per_applicant(
        with_loan_length_means(materialized_loans.where(_HAS_APPLICANT)),
        [_COMPARED_OVERALL],
    )


def features(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Build all 155 bureau features, one row per applicant with a bureau loan. Each input is read once."""
    materialized_loans = materialize(
        build_loan_metrics(bureau, balance), "bureau_loans"
    )
    applicant_features, loan_length_features = run_actions_concurrently(
        bureau.sparkSession,
        lambda: build_applicant_features(materialized_loans),
        lambda: build_loan_length_features(materialized_loans),
    )
    return applicant_features.join(loan_length_features, APPLICANT_ID)


def compute_debt_to_income(applicants: DataFrame, bureau: DataFrame) -> DataFrame:
    """Compute each applicant's loan totals and debt-to-income ratio for all, active and last-12-month loans."""
    aggregations = {
        BUREAU_LOAN_ID: ["size"],
        "amt_credit_sum": ["sum"],
        "amt_credit_sum_debt": ["sum"],
    }
    segments = [
        Segment("total_", aggregations),
        Segment("active_", aggregations, IS_ACTIVE),
        *build_trailing_segments("last{months}m_", aggregations, "days_credit", [12]),
    ]
    output_exprs = {}
    for prefix in (segment.prefix for segment in segments):
        debt_column = f"{prefix}amt_credit_sum_debt_sum"
        output_exprs |= {
            f"{prefix}loans": f"{prefix}{BUREAU_LOAN_ID}_size",
            f"{prefix}credit": f"{prefix}amt_credit_sum_sum",
            f"{prefix}debt": debt_column,
            f"{prefix}debt_to_income": safe_divide(debt_column, "amt_income_total"),
        }
    joined_df = applicants.join(
        aggregate_per_applicant(bureau, segments), APPLICANT_ID, "left"
    )
    return joined_df.selectExpr(
        APPLICANT_ID, "amt_income_total", *alias_expressions(output_exprs)
    )


def _build_balance_metrics(balance: DataFrame) -> DataFrame:
    overdue_share = " + ".join(f"status_{status}" for status in OVERDUE_STATUSES)
    return derive_columns(aggregate_balances(balance), {"status_12345": overdue_share})
