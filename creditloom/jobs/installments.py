"""Jobs for instalment payments."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs import headline_columns
from creditloom.operators.columns import find_columns, select_columns
from creditloom.operators.ordered import top_n_per_group
from creditloom.plans import installments
from creditloom.plans.late_runs import late_runs
from creditloom.sources.schemas import APPLICANT_ID
from creditloom.sources.tables import read_table
from creditloom.storage import write_result

_PAYMENTS_TABLE = "installments_payments"


def installment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the instalment total, shortfall, days late or early, and derived flags to each payment."""
    return installments.with_payment_metrics(
        read_table(spark, data_dir, _PAYMENTS_TABLE)
    )


def installment_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amount and timeliness metrics across all payments per applicant."""
    return installments.aggregate_by_loan(
        read_table(spark, data_dir, _PAYMENTS_TABLE), installments.OVERALL_SEGMENTS
    )


def installment_recent_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all payments on each applicant's loans with an instalment due in the last 36 and 60 months."""
    return installments.aggregate_by_loan(
        read_table(spark, data_dir, _PAYMENTS_TABLE), installments.RECENT_LOAN_SEGMENTS
    )


def installment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's days-past-due and overpayment trends (positive if falling, negative if rising)."""
    return installments.build_trend_features(
        read_table(spark, data_dir, _PAYMENTS_TABLE)
    )


def installment_last_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments on the loan with each applicant's latest instalment."""
    return installments.build_last_loan_features(
        read_table(spark, data_dir, _PAYMENTS_TABLE)
    )


def installment_true_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late-payment features per applicant, where late means paid after the due date."""
    return installments.build_past_due_features(
        read_table(spark, data_dir, _PAYMENTS_TABLE)
    )


def installment_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_from: str = installments.DAYS_BEFORE_DUE,
) -> DataFrame:
    """Write all 100 repayment features per applicant and return the headline columns."""
    features = installments.features(
        read_table(spark, data_dir, _PAYMENTS_TABLE), late_from
    )
    return select_columns(
        write_result(features, output_dir, "installment_features"),
        headline_columns.INSTALLMENTS,
    )


def last_k_payments(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Return each applicant's ``k`` latest payment rows, ranked newest first in the ``recency`` column."""
    payments = read_table(spark, data_dir, _PAYMENTS_TABLE)
    latest = top_n_per_group(
        payments, [APPLICANT_ID], installments.latest_first_order(), k, "recency"
    )
    return select_columns(
        latest,
        [APPLICANT_ID, "recency", *find_columns(payments, exclude=[APPLICANT_ID])],
    )


def late_payment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's runs of consecutive late payments over their full history using pandas."""
    return late_runs(read_table(spark, data_dir, _PAYMENTS_TABLE))
