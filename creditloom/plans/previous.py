"""Features from applicants' previous applications with this lender."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.arithmetic import days_between, safe_divide
from creditloom.functions.conditions import null_safe_equals, sentinel_to_null
from creditloom.functions.names import Sql
from creditloom.operators.aggregate import Segment, aggregate, build_trailing_segments
from creditloom.operators.columns import derive_columns
from creditloom.operators.encode import (
    Indicator,
    infer_indicators,
    build_indicator_expressions,
    build_indicators,
    build_share_maps,
    with_share_columns,
)
from creditloom.operators.skew import repartition_with_salt
from creditloom.plans.installments import compute_loan_totals
from creditloom.session import run_actions_concurrently
from creditloom.sources.schemas import APPLICANT_ID, LOAN_ID, MISSING_DATE_SENTINEL
from creditloom.storage import materialize

PREFIX = "prev_"
CATEGORY_COLUMNS = (
    "name_contract_status",
    "name_contract_type",
    "channel_type",
    "name_type_suite",
    "name_yield_group",
    "product_combination",
    "name_product_type",
    "name_client_type",
)
PRODUCTS = ("Cash loans", "Consumer loans", "Revolving loans")
# These categories always get a share column under their base name, even if absent from the data.
EXPECTED_CATEGORIES = {
    "name_contract_status": ("Approved", "Refused"),
    "name_contract_type": PRODUCTS,
}

_PRODUCT_INDICATORS = build_indicator_expressions(
    build_indicators({"name_contract_type": PRODUCTS})
)
_PRODUCT_SHARES = {name: ["mean"] for name in _PRODUCT_INDICATORS}

IS_APPROVED = null_safe_equals("name_contract_status", "Approved")
IS_ACTIVE = (
    f"({IS_APPROVED} AND {null_safe_equals('days_last_due', MISSING_DATE_SENTINEL)})"
)

PRICING_METRICS: dict[str, Sql] = {
    "application_credit_diff": "amt_application - amt_credit",
    "application_credit_ratio": safe_divide("amt_application", "amt_credit"),
    "credit_to_annuity_ratio": safe_divide("amt_credit", "amt_annuity"),
    "down_payment_to_credit": safe_divide("amt_down_payment", "amt_credit"),
    "simple_interests": safe_divide(
        f"{safe_divide('amt_annuity * cnt_payment', 'amt_credit')} - 1", "cnt_payment"
    ),
}

_SCHEDULE_DAYS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)
_CLEANED_DAYS = {
    name: sentinel_to_null(name, MISSING_DATE_SENTINEL) for name in _SCHEDULE_DAYS
}
SCHEDULE_METRICS: dict[str, Sql] = {
    **_CLEANED_DAYS,
    "days_last_due_diff": days_between(
        _CLEANED_DAYS["days_last_due"], _CLEANED_DAYS["days_last_due_1st_version"]
    ),
}

# Aggregates for approved and active loans use the raw schedule, where a missing date is a far-future
# sentinel value. The raw columns are kept alongside the cleaned ones under this prefix.
_RAW_PREFIX = "recorded_"
_RAW_SCHEDULE = {
    **{name: name for name in _SCHEDULE_DAYS},
    "days_last_due_diff": days_between("days_last_due", "days_last_due_1st_version"),
}
_RAW_COLUMN_NAMES = {name: _RAW_PREFIX + name for name in _RAW_SCHEDULE}

# Feature definitions: the per-column aggregations for each segment of previous applications.
OVERALL_SEGMENTS = [
    Segment(
        PREFIX,
        {
            "amt_annuity": ["min", "max", "mean"],
            "amt_down_payment": ["max", "mean"],
            "application_credit_diff": ["min", "max", "mean"],
            "application_credit_ratio": ["min", "max", "mean", "var"],
            "cnt_payment": ["max", "mean"],
            "credit_to_annuity_ratio": ["max", "mean"],
            "days_decision": ["min", "max", "mean"],
            "days_termination": ["max"],
            "down_payment_to_credit": ["mean"],
            "hour_appr_process_start": ["min", "max", "mean"],
            "rate_down_payment": ["max", "mean"],
            LOAN_ID: ["nunique"],
        },
    )
]

ACTIVE_SEGMENTS = [
    Segment(
        "prev_active_",
        {
            "amt_annuity": ["max", "sum"],
            "amt_application": ["max", "mean"],
            "amt_credit": ["sum"],
            "amt_down_payment": ["max", "mean"],
            "amt_payment": ["sum"],
            "cnt_payment": ["mean", "sum"],
            "days_decision": ["min", "mean"],
            "days_last_due_1st_version": ["min", "max", "mean"],
            "instalment_payment_diff": ["max", "mean"],
            "remaining_debt": ["max", "mean", "sum"],
            "repayment_ratio": ["mean"],
            "simple_interests": ["mean"],
            LOAN_ID: ["nunique"],
        },
        "is_running",
        sources=_RAW_COLUMN_NAMES,
    )
]

APPROVED = [
    Segment(
        "approved_",
        {
            "amt_annuity": ["min", "max", "mean"],
            "amt_credit": ["min", "max", "mean"],
            "amt_down_payment": ["max"],
            "amt_goods_price": ["max"],
            "application_credit_diff": ["max"],
            "application_credit_ratio": ["min", "max", "mean"],
            "cnt_payment": ["max", "mean"],
            "credit_to_annuity_ratio": ["max", "mean"],
            "days_decision": ["min", "mean"],
            "days_first_drawing": ["max", "mean"],
            "days_first_due": ["min", "mean"],
            "days_last_due": ["max", "mean"],
            "days_last_due_1st_version": ["min", "max", "mean"],
            "days_last_due_diff": ["min", "max", "mean"],
            "days_termination": ["mean"],
            "hour_appr_process_start": ["min", "max"],
            "simple_interests": ["min", "max", "mean"],
            LOAN_ID: ["nunique"],
        },
        IS_APPROVED,
        sources=_RAW_COLUMN_NAMES,
    )
]

REFUSED_SEGMENTS = [
    Segment(
        "refused_",
        {
            "amt_application": ["max", "mean"],
            "amt_credit": ["min", "max"],
            "application_credit_diff": ["min", "max", "mean", "var"],
            "application_credit_ratio": ["min", "mean"],
            "cnt_payment": ["max", "mean"],
            "days_decision": ["min", "max", "mean"],
            **_PRODUCT_SHARES,
        },
        null_safe_equals("name_contract_status", "Refused"),
    )
]

LOAN_TYPE_SEGMENTS = [
    Segment(
        prefix,
        {
            "amt_annuity": ["max", "mean"],
            "amt_credit": ["sum"],
            "application_credit_diff": ["min", "var"],
            "application_credit_ratio": ["min", "max", "mean"],
            "cnt_payment": ["mean"],
            "days_decision": ["max"],
            "days_last_due_1st_version": ["max", "mean"],
            "simple_interests": ["min", "max", "mean", "var"],
        },
        null_safe_equals("name_contract_type", product),
    )
    for prefix, product in {
        "prev_consumer_": "Consumer loans",
        "prev_cash_": "Cash loans",
    }.items()
]

PAID_LATE_SEGMENTS = [
    Segment(
        "prev_late_",
        {
            "application_credit_diff": ["min"],
            "days_decision": ["min", "max", "mean"],
            "days_last_due_1st_version": ["min", "max", "mean"],
            **_PRODUCT_SHARES,
        },
        "was_paid_late",
    )
]

RECENT_SEGMENTS = build_trailing_segments(
    "prev_last{months}m_",
    {
        "amt_annuity": ["max", "mean"],
        "amt_credit": ["sum"],
        "application_credit_diff": ["min"],
        "application_credit_ratio": ["min", "max", "mean"],
        "days_decision": ["min", "mean"],
        "days_last_due_1st_version": ["min", "max", "mean"],
        **_PRODUCT_SHARES,
        "simple_interests": ["max", "mean"],
    },
    day="days_decision",
    months=(12, 24),
)

TOTAL_REPAYMENT = {
    "total_repayment_ratio": safe_divide(
        "prev_active_amt_payment_sum", "prev_active_amt_credit_sum"
    )
}


def loans(previous: DataFrame, clean_approved_days: bool = False) -> DataFrame:
    """Add pricing metrics to each previous application and replace sentinel schedule dates with null.

    With ``clean_approved_days``, aggregates for approved and active loans also ignore sentinel dates.
    """
    approved_schedule = SCHEDULE_METRICS if clean_approved_days else _RAW_SCHEDULE
    approved_exprs = {
        "is_running": IS_ACTIVE,
        **{_RAW_PREFIX + name: sql for name, sql in approved_schedule.items()},
    }
    return derive_columns(
        previous,
        PRICING_METRICS | SCHEDULE_METRICS | _PRODUCT_INDICATORS | approved_exprs,
    )


def with_repayments(previous: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each loan's billed and paid totals and repayment metrics; all are null for loans with no payment rows.

    ``payments`` can be raw payment rows or their per-loan partial aggregates. An instalment with multiple
    partial payments is counted as billed once per payment.
    """
    repayment_exprs = {
        "instalment_payment_diff": "amt_instalment - amt_payment",
        "remaining_debt": "amt_credit - amt_payment",
        "repayment_ratio": safe_divide("amt_payment", "amt_credit"),
    }
    return derive_columns(
        previous.join(compute_loan_totals(payments), LOAN_ID, "left"), repayment_exprs
    )


def per_applicant(loan_metrics: DataFrame, segments: Sequence[Segment]) -> DataFrame:
    """Aggregate previous applications per applicant, computing all segments in a single pass."""
    return aggregate(loan_metrics, [APPLICANT_ID], segments, unique=[LOAN_ID])


def statistics(
    previous: DataFrame,
    payments: DataFrame,
    include_late: bool = False,
    clean_approved_days: bool = False,
) -> DataFrame:
    """Compute 172 features per applicant with a previous application.

    ``include_late`` adds ten aggregates over loans with at least one late payment.
    """
    repartitioned = repartition_with_salt(
        with_repayments(previous, payments), [APPLICANT_ID], LOAN_ID, previous
    )
    loan_metrics = loans(repartitioned, clean_approved_days)
    segments = [
        *OVERALL_SEGMENTS,
        *ACTIVE_SEGMENTS,
        *APPROVED,
        *REFUSED_SEGMENTS,
        *LOAN_TYPE_SEGMENTS,
        *RECENT_SEGMENTS,
    ]
    return derive_columns(
        per_applicant(
            loan_metrics, segments + PAID_LATE_SEGMENTS if include_late else segments
        ),
        TOTAL_REPAYMENT,
    )


def category_shares(previous: DataFrame) -> DataFrame:
    """Build a category share map per applicant for each categorical column."""
    return build_share_maps(previous, APPLICANT_ID, CATEGORY_COLUMNS)


def find_shares(share_maps: DataFrame) -> list[Indicator]:
    """Return share column indicators for the expected categories and all other observed values."""
    return infer_indicators(share_maps, EXPECTED_CATEGORIES)


def features(
    previous: DataFrame,
    payments: DataFrame,
    include_late: bool = False,
    clean_approved_days: bool = False,
) -> DataFrame:
    """Return the :func:`statistics` features with a share column added for each category value."""
    stats, share_maps = run_actions_concurrently(
        previous.sparkSession,
        lambda: statistics(previous, payments, include_late, clean_approved_days),
        lambda: materialize(category_shares(previous), "shares"),
    )
    return with_share_columns(
        stats, share_maps, APPLICANT_ID, PREFIX, find_shares(share_maps)
    )
