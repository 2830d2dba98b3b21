"""Jobs that compute descriptive statistics for payment and credit amounts."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.inputs import read_applicants
from creditloom.operators.aggregate import (
    Segment,
    Statistics,
    aggregate,
    aggregate_and_join,
)
from creditloom.operators.columns import summarize
from creditloom.operators.quantiles import approx_quantiles
from creditloom.sources.schemas import APPLICANT_ID, LOAN_ID
from creditloom.sources.tables import read_table, read_tables

PAYMENT_STATISTICS = {
    "amt_payment": ["min", "max", "mean", "sum", "var", "size"],
    "amt_instalment": ["max", "sum"],
    "days_entry_payment": ["min", "max", "nunique"],
    "num_instalment_number": ["nunique"],
}


def loan_payment_summary(
    spark: SparkSession,
    data_dir: str,
    key: str = LOAN_ID,
    prefix: str = "pay_",
    statistics: Statistics = PAYMENT_STATISTICS,
) -> DataFrame:
    """Aggregate payments by ``key`` and join the requested statistics to every previous application."""
    loans, payments = read_tables(
        spark, data_dir, "previous_application", "installments_payments"
    )
    return aggregate_and_join(
        loans.select(LOAN_ID, APPLICANT_ID), payments, [key], prefix, statistics
    )


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics of payment amounts per applicant, using exact quantiles."""
    statistics = [
        "count",
        "sum",
        "mean",
        "min",
        "max",
        "std",
        "median",
        "iqr",
        "skew",
        "kurt",
    ]
    payments = read_table(spark, data_dir, "installments_payments")
    return aggregate(
        payments, [APPLICANT_ID], [Segment("", {"amt_payment": statistics})]
    )


def bureau_credit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join descriptive statistics of bureau credit amounts to every applicant; skewness is bias-corrected."""
    statistics = {"amt_credit_sum": ["count", "median", "iqr", "sample_skew", "kurt"]}
    applicants = read_applicants(spark, data_dir).select(APPLICANT_ID)
    joined_df = aggregate_and_join(
        applicants,
        read_table(spark, data_dir, "bureau"),
        [APPLICANT_ID],
        "",
        statistics,
    )
    return joined_df.withColumnRenamed(
        "amt_credit_sum_sample_skew", "amt_credit_sum_skew"
    )


def approx_payment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each applicant's payment amounts in one pass, using a bounded-size sketch."""
    aggregations = {
        "amounts": "count(amt_payment)",
        "q": approx_quantiles("amt_payment", [0.25, 0.5, 0.75]),
    }
    summary = summarize(
        read_table(spark, data_dir, "installments_payments"),
        [APPLICANT_ID],
        aggregations,
    )
    return summary.selectExpr(
        APPLICANT_ID,
        "amounts",
        "q[0] AS q1",
        "q[1] AS q2",
        "q[2] AS q3",
        "q[2] - q[0] AS iqr",
    )
