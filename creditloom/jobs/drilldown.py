"""Drill-down jobs that return the loans and rows behind per-applicant features, to explain or audit a score."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.inputs import read_applicants
from creditloom.operators.aggregate import Segment
from creditloom.operators.columns import select_columns, summarize
from creditloom.operators.group_statistics import with_group_statistics
from creditloom.operators.joins import (
    distinct_keys,
    left_join_lookup,
    filter_recently_active,
    semi_join,
)
from creditloom.operators.ordered import (
    ascending,
    first_known,
    last_known,
    get_latest_entity_rows,
    get_latest_rows,
    compute_trend_slopes,
)
from creditloom.operators.rollup import two_level_rollup
from creditloom.operators.running import with_row_index
from creditloom.plans import cards
from creditloom.plans.installments import IS_PAID_LATE
from creditloom.sources.schemas import APPLICANT_ID, LOAN_ID
from creditloom.sources.tables import read_table, read_tables

_LOAN_TERM_COLUMNS = (
    "name_contract_type",
    "amt_credit",
    "cnt_payment",
    "days_decision",
)
_PRODUCT_COLUMNS = ("product_combination", "channel_type")


def late_paid_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans with at least one late payment, including those with no matching application."""
    return distinct_keys(
        read_table(spark, data_dir, "installments_payments"),
        [APPLICANT_ID, LOAN_ID],
        IS_PAID_LATE,
    )


def late_paid_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan terms of previous applications with at least one late payment."""
    loans, payments = read_tables(
        spark, data_dir, "previous_application", "installments_payments"
    )
    return semi_join(
        select_columns(loans, [LOAN_ID, APPLICANT_ID, *_LOAN_TERM_COLUMNS]),
        payments,
        [LOAN_ID],
        IS_PAID_LATE,
    )


def payments_with_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join payments to their loan terms, which are null for loans with no matching application."""
    payments, loans = read_tables(
        spark, data_dir, "installments_payments", "previous_application"
    )
    return left_join_lookup(
        payments, select_columns(loans, [LOAN_ID, *_LOAN_TERM_COLUMNS]), [LOAN_ID]
    )


def latest_loan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments on the loan with each applicant's latest instalment."""
    payments = read_table(spark, data_dir, "installments_payments")
    return get_latest_entity_rows(
        payments, [APPLICANT_ID], LOAN_ID, ["days_instalment"]
    )


def active_card_statements(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Return the full statement history of cards reported in the last ``months`` months."""
    statements = read_table(spark, data_dir, "credit_card_balance")
    balances = select_columns(statements, [*cards.CARD_KEYS, *cards.STATEMENT_COLUMNS])
    return filter_recently_active(balances, cards.CARD_KEYS, "months_balance", -months)


def card_balance_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-statement trend slopes of each card's balance and credit limit over its full history."""
    statements = read_table(spark, data_dir, "credit_card_balance")
    trends = {
        "balance_trend": ("amt_balance", None),
        "limit_trend": ("amt_credit_limit_actual", None),
    }
    return compute_trend_slopes(
        statements, cards.CARD_KEYS, ascending(*cards.STATEMENT_COLUMNS), trends
    )


def pos_latest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest monthly record per point-of-sale or cash loan, breaking ties by highest days past due."""
    return get_latest_rows(
        read_table(spark, data_dir, "pos_cash_balance"),
        [APPLICANT_ID, LOAN_ID],
        ["months_balance", "sk_dpd"],
    )


def pos_term_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last non-null term and status of each point-of-sale or cash loan."""
    aggregations = {
        f"{prefix}_{name}": agg_func(column, ["months_balance"])
        for name, column in {
            "term": "cnt_instalment",
            "status": "name_contract_status",
        }.items()
        for prefix, agg_func in {"first": first_known, "last": last_known}.items()
    }
    return summarize(
        read_table(spark, data_dir, "pos_cash_balance"),
        [APPLICANT_ID, LOAN_ID],
        aggregations,
    )


def pos_arrears_by_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate days past due by loan and then by applicant, so loans are weighted equally regardless of length."""
    per_loan = {"sk_dpd": ["max", "mean", "size"]}
    per_applicant = Segment(
        "loan_",
        {
            "sk_dpd_max": ["mean"],
            "sk_dpd_mean": ["mean", "max"],
            "sk_dpd_size": ["mean"],
        },
    )
    balances = read_table(spark, data_dir, "pos_cash_balance")
    return two_level_rollup(
        balances, [APPLICANT_ID], [LOAN_ID], per_loan, per_applicant
    )


def product_credit_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each previous application's credit with the mean, median, stddev and sum for its product and channel."""
    loans = select_columns(
        read_table(spark, data_dir, "previous_application"),
        [LOAN_ID, *_PRODUCT_COLUMNS, "amt_credit"],
    )
    aggregations = {
        f"product_credit_{name}": ("amt_credit", name)
        for name in ("mean", "median", "std", "sum")
    }
    return with_group_statistics(loans, _PRODUCT_COLUMNS, aggregations)


def external_score_ranking(
    spark: SparkSession, data_dir: str, score: str = "ext_source_2"
) -> DataFrame:
    """Assign each applicant a zero-based position by ascending external score, with nulls last."""
    scores = select_columns(read_applicants(spark, data_dir), [APPLICANT_ID, score])
    return with_row_index(scores, [], ascending(score, APPLICANT_ID), "position")
