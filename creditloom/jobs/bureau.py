"""Jobs for credit bureau loans and their monthly balances."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs import headline_columns
from creditloom.jobs.inputs import read_applicants
from creditloom.operators.columns import select_columns
from creditloom.plans import bureau
from creditloom.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID
from creditloom.sources.tables import read_table, read_tables
from creditloom.storage import materialize, write_result


def bureau_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reported loan's month range and the fraction of months in each status."""
    return bureau.aggregate_balances(read_table(spark, data_dir, "bureau_balance"))


def bureau_loan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration, debt and arrears metrics for each bureau loan."""
    balance_cols = [
        "months_balance_mean",
        "months_balance_size",
        "status_0",
        "status_12345",
    ]
    return select_columns(
        _read_loans(spark, data_dir),
        [BUREAU_LOAN_ID, APPLICANT_ID, *bureau.LOAN_METRICS, *balance_cols],
    )


def bureau_loan_length_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bureau loan with the mean metrics of all loans that have the same history length."""
    loans = _read_loans_with_length_means(spark, data_dir)
    return select_columns(
        loans,
        [
            BUREAU_LOAN_ID,
            APPLICANT_ID,
            "months_balance_size",
            *bureau.LOAN_LENGTH_MEANS,
        ],
    )


def bureau_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all bureau loans per applicant."""
    return bureau.aggregate_per_applicant(
        _read_loans_with_length_means(spark, data_dir), bureau.OVERALL_SEGMENTS
    )


def bureau_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's active and closed bureau loans separately."""
    return bureau.aggregate_per_applicant(
        _read_loans(spark, data_dir), bureau.STATUS_SEGMENTS
    )


def bureau_by_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's bureau loans by type: consumer credit, card, mortgage, car loan and microloan."""
    return bureau.aggregate_per_applicant(
        bureau.build_loan_metrics(read_table(spark, data_dir, "bureau")),
        bureau.LOAN_TYPE_SEGMENTS,
    )


def bureau_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's bureau loans opened in the last 6 and 12 months."""
    return bureau.aggregate_per_applicant(
        _read_loans(spark, data_dir), bureau.RECENT_SEGMENTS
    )


def bureau_last_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum overdue amount from each applicant's latest bureau loan where it is not null."""
    return bureau.aggregate_per_applicant(
        read_table(spark, data_dir, "bureau"), [], bureau.LAST_OVERDUE
    )


def bureau_debt_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's bureau debt relative to income for all, active and recent loans."""
    return bureau.compute_debt_to_income(
        read_applicants(spark, data_dir), read_table(spark, data_dir, "bureau")
    )


def bureau_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all 155 bureau features per applicant and return the headline columns."""
    features = bureau.features(
        *read_tables(spark, data_dir, "bureau", "bureau_balance")
    )
    return select_columns(
        write_result(features, output_dir, "bureau_features"), headline_columns.BUREAU
    )


def _read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return bureau.build_loan_metrics(
        *read_tables(spark, data_dir, "bureau", "bureau_balance")
    )


def _read_loans_with_length_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return bureau.with_loan_length_means(
        materialize(_read_loans(spark, data_dir), "bureau_loans")
    )
