"""Features from the monthly balances of point-of-sale (POS) and cash loans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from creditloom.functions.arithmetic import nan_to_null, safe_divide
from creditloom.functions.conditions import null_safe_equals, flag
from creditloom.functions.names import Sql
from creditloom.functions.ordering import pack_int_pair, unpack_second_int
from creditloom.operators.aggregate import Segment
from creditloom.operators.columns import derive_columns, find_columns, summarize
from creditloom.operators.encode import (
    Indicator,
    infer_indicators,
    build_indicator_expressions,
    build_indicators,
    build_share_maps,
    with_share_columns,
)
from creditloom.operators.ordered import descending, top_n_per_group
from creditloom.operators.rollup import finalize_partials, compute_partials
from creditloom.session import run_actions_concurrently
from creditloom.sources.schemas import APPLICANT_ID, LOAN_ID
from creditloom.storage import materialize

PREFIX = "pos_"
STATUS = "name_contract_status"
MAIN_STATUSES = ("Active", "Completed")
# Statuses too rare to help the model.
RARE_STATUSES = ("Canceled", "Amortized debt", "XNA")
NUM_RECENT_LOANS = 3

_IS_LATE = "sk_dpd > 0"
_STATUS_VOCABULARY = {STATUS: [*MAIN_STATUSES, *RARE_STATUSES]}

# Aggregations over all of an applicant's monthly balances.
_ARREARS_STATISTICS = {
    "late_payment": ["mean"],
    "months_balance": ["size", "min", "max"],
    "sk_dpd": ["max", "mean", "sum", "var"],
    "sk_dpd_def": ["max", "mean", "sum"],
    LOAN_ID: ["nunique"],
}
_OVERALL_SEGMENTS = [Segment(PREFIX, _ARREARS_STATISTICS)]

# First and last non-null values are ordered by month, with the value as the tie-breaker for restated months.
_LOAN_PROGRESS: dict[str, Sql] = {
    "completed_share": f"count_if({null_safe_equals(STATUS, 'Completed')}) / count(1)",
    "first_term": unpack_second_int(
        f"min({pack_int_pair('months_balance', 'cnt_instalment')})"
    ),
    "last_term": unpack_second_int(
        f"max({pack_int_pair('months_balance', 'cnt_instalment')})"
    ),
    "instalments_left": unpack_second_int(
        f"max({pack_int_pair('months_balance', 'cnt_instalment_future')})"
    ),
}

# All four are totals over the applicant's loans, including those with "mean" in the name.
_COMPLETION: dict[str, Sql] = {
    "pos_loan_completed_mean": "sum(completed_share)",
    "pos_completed_before_mean": "count_if(completed_share > 0 AND first_term > last_term)",
    "pos_remaining_instalments": "coalesce(sum(instalments_left), 0)",
    "pos_remaining_instalments_ratio": nan_to_null(
        f"coalesce(sum({safe_divide('instalments_left', 'last_term')}), 0)"
    ),
}


def build_overall_features(months: DataFrame) -> DataFrame:
    """Aggregate arrears and the share of months in each of the five predefined statuses per applicant."""
    statuses = build_indicator_expressions(build_indicators(_STATUS_VOCABULARY))
    segments = [*_OVERALL_SEGMENTS, Segment(PREFIX, dict.fromkeys(statuses, ["mean"]))]
    return finalize_partials(
        _compute_loan_partials(derive_columns(months, statuses), segments),
        [APPLICANT_ID],
        segments,
        unique=[LOAN_ID],
    )


def build_completion_features(months: DataFrame) -> DataFrame:
    """Sum completion shares, early payoffs and remaining instalments over each applicant's loans."""
    return summarize(_compute_loan_partials(months), [APPLICANT_ID], _COMPLETION)


def build_recent_late_features(
    months: DataFrame, num_loans: int = NUM_RECENT_LOANS
) -> DataFrame:
    """Average the number of late months over each applicant's ``num_loans`` loans with the highest IDs."""
    return _average_recent_late_months(_compute_loan_partials(months), num_loans)


def statistics(months: DataFrame) -> DataFrame:
    """Compute 17 features per applicant with a POS or cash loan, in a single pass over the monthly balances."""
    loan_partials = materialize(
        _compute_loan_partials(months, _OVERALL_SEGMENTS), "pos_loans"
    )
    summary = finalize_partials(
        loan_partials, [APPLICANT_ID], _OVERALL_SEGMENTS, _COMPLETION, unique=[LOAN_ID]
    )
    return summary.join(
        _average_recent_late_months(loan_partials, NUM_RECENT_LOANS),
        APPLICANT_ID,
        "left",
    )


def build_category_share_maps(months: DataFrame) -> DataFrame:
    """Build a category share map per applicant for the status and every other string column."""
    return build_share_maps(
        months, APPLICANT_ID, find_columns(months, of_type=StringType)
    )


def infer_share_indicators(share_maps: DataFrame) -> list[Indicator]:
    """Return share column indicators for the main statuses and all observed values, excluding rare statuses."""
    indicators = infer_indicators(
        share_maps, _STATUS_VOCABULARY, taken=_ARREARS_STATISTICS
    )
    return [
        indicator
        for indicator in indicators
        if indicator.column != STATUS or indicator.value not in RARE_STATUSES
    ]


def features(months: DataFrame) -> DataFrame:
    """Return the :func:`statistics` features with category share columns added."""
    stats, share_maps = run_actions_concurrently(
        months.sparkSession,
        lambda: statistics(months),
        lambda: materialize(build_category_share_maps(months), "shares"),
    )
    return with_share_columns(
        stats, share_maps, APPLICANT_ID, PREFIX, infer_share_indicators(share_maps)
    )


def _compute_loan_partials(
    months: DataFrame, segments: Sequence[Segment] = ()
) -> DataFrame:
    flagged = derive_columns(months, {"late_payment": flag(_IS_LATE)})
    return compute_partials(
        flagged,
        [APPLICANT_ID, LOAN_ID],
        segments,
        {"late_months": "sum(late_payment)", **_LOAN_PROGRESS},
    )


def _average_recent_late_months(loan_partials: DataFrame, num_loans: int) -> DataFrame:
    recent_loans = top_n_per_group(
        loan_partials, [APPLICANT_ID], descending(LOAN_ID), num_loans, "_rank"
    )
    return summarize(
        recent_loans, [APPLICANT_ID], {"late_payment_sum": "avg(late_months)"}
    )
