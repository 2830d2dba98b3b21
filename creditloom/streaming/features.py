"""Streaming feature transformations. Results are independent of micro-batch boundaries."""

from pyspark.sql import DataFrame

from creditloom.operators.aggregate import Segment, aggregate
from creditloom.operators.columns import derive_columns, alias_expressions, summarize
from creditloom.operators.joins import look_up
from creditloom.plans import application, previous
from creditloom.plans.installments import INSTALMENT_KEYS, with_lateness_metrics
from creditloom.plans.matrix import CROSS_TABLE_RATIOS
from creditloom.sources.schemas import APPLICANT_ID, LOAN_ID

# Treat a shortfall of up to half a cent as rounding error.
IS_SETTLED = "(shortfall > 0.005) IS NOT TRUE"

_RUNNING_FEATURES = Segment(
    "ins_",
    {
        LOAN_ID: ["size"],
        "amt_instalment": ["sum"],
        "amt_payment": ["min", "max", "mean", "sum"],
        "days_entry_payment": ["max"],
        "dpd": ["max", "mean"],
        "dpd_7": ["mean"],
        "dpd_15": ["mean"],
    },
)

_HISTORY_RATIOS = (
    "bureau_income_credit_ratio",
    "current_to_approved_credit_mean_ratio",
    "days_credit_mean_to_employed",
)


def compute_running_payment_features(payments_df: DataFrame) -> DataFrame:
    """Compute running payment aggregates, using constant-size state per applicant."""
    return aggregate(
        with_lateness_metrics(payments_df), [APPLICANT_ID], [_RUNNING_FEATURES]
    )


def compute_instalment_balances(payments_df: DataFrame) -> DataFrame:
    """Compute each instalment's balance. Settled instalments are kept because a reversal can reopen them."""
    paid_expr = "coalesce(sum(amt_payment), 0)"
    balance_exprs = {
        "payments": "count(1)",
        "amt_due": "max(amt_instalment)",
        "amt_paid": paid_expr,
        "shortfall": f"max(amt_instalment) - {paid_expr}",
        "last_entry_day": "max(days_entry_payment)",
    }
    return summarize(payments_df, INSTALMENT_KEYS, balance_exprs)


def build_history_profile(
    bureau_df: DataFrame, previous_applications_df: DataFrame
) -> DataFrame:
    """Aggregate bureau loans and approved applications to one row per applicant for :func:`enrich_applications`."""
    bureau_segment = Segment(
        "bureau_", {"amt_credit_sum": ["mean"], "days_credit": ["mean"]}
    )
    approved_segment = Segment("approved_", {"amt_credit": ["mean"]})
    approved_df = aggregate(
        previous_applications_df.where(previous.IS_APPROVED),
        [APPLICANT_ID],
        [approved_segment],
    )
    return aggregate(bureau_df, [APPLICANT_ID], [bureau_segment]).join(
        approved_df, APPLICANT_ID, "full"
    )


def enrich_applications(applications: DataFrame, profile: DataFrame) -> DataFrame:
    """Clean a batch of new applications, join each applicant's history profile and compute ratio features."""
    ratio_exprs = {
        "credit_to_annuity_ratio": application.RATIO_FEATURES["credit_to_annuity_ratio"]
    }
    joined_df = look_up(
        derive_columns(application.applicants(applications), ratio_exprs),
        profile,
        [APPLICANT_ID],
    )
    return joined_df.selectExpr(
        APPLICANT_ID,
        *ratio_exprs,
        *alias_expressions(
            {name: CROSS_TABLE_RATIOS[name] for name in _HISTORY_RATIOS}
        ),
    )
