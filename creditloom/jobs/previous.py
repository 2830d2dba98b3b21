"""Feature jobs for applicants' previous applications to this lender."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.names import quote
from creditloom.jobs import headline_columns
from creditloom.operators import encode
from creditloom.operators.columns import derive_columns, select_columns
from creditloom.plans import previous
from creditloom.session import create_local_dataframe
from creditloom.sources.schemas import APPLICANT_ID, LOAN_ID
from creditloom.sources.tables import read_table, read_tables
from creditloom.storage import resolve_output_dir, write_result, write_table


def previous_loan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pricing and schedule metrics for each previous application, with sentinel dates removed."""
    return select_columns(
        _read_loans(spark, data_dir),
        [LOAN_ID, APPLICANT_ID, *previous.PRICING_METRICS, *previous.SCHEDULE_METRICS],
    )


def previous_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the amounts, terms and timing of previous applications per applicant, regardless of status."""
    return previous.per_applicant(
        _read_loans(spark, data_dir), previous.OVERALL_SEGMENTS
    )


def previous_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of previous applications per applicant and category value."""
    applications = read_table(spark, data_dir, "previous_application")
    rates = encode.compute_category_frequencies(
        applications, [APPLICANT_ID], previous.CATEGORY_COLUMNS
    )
    return rates.withColumnRenamed("rows", "applications")


def previous_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repayments and outstanding balances on active loans per applicant."""
    return derive_columns(
        previous.per_applicant(
            _read_loans_with_repayments(spark, data_dir), previous.ACTIVE_SEGMENTS
        ),
        previous.TOTAL_REPAYMENT,
    )


def previous_approved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate approved applications per applicant."""
    return previous.per_applicant(_read_loans(spark, data_dir), previous.APPROVED)


def previous_refused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refused applications per applicant."""
    return previous.per_applicant(
        _read_loans(spark, data_dir), previous.REFUSED_SEGMENTS
    )


def previous_by_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumer loan and cash loan applications separately per applicant."""
    return previous.per_applicant(
        _read_loans(spark, data_dir), previous.LOAN_TYPE_SEGMENTS
    )


def previous_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's loans that had at least one late payment."""
    return previous.per_applicant(
        _read_loans_with_repayments(spark, data_dir), previous.PAID_LATE_SEGMENTS
    )


def previous_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate applications per applicant over one- and two-year lookback windows on the decision date."""
    return previous.per_applicant(
        _read_loans(spark, data_dir), previous.RECENT_SEGMENTS
    )


def previous_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    include_late: bool = False,
    clean_approved_days: bool = False,
) -> DataFrame:
    """Write all previous-application features per applicant and return the headline columns."""
    inputs = read_tables(
        spark, data_dir, "previous_application", "installments_payments"
    )
    features = previous.features(*inputs, include_late, clean_approved_days)
    return select_columns(
        write_result(features, output_dir, "previous_features"),
        headline_columns.PREVIOUS,
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one-hot encoded previous applications and a lookup table describing the indicator columns.

    Returns each application's indicators as an array, ordered by the lookup table's ``position``.
    """
    folder = resolve_output_dir(spark, output_dir, "one_hot_encode")
    applications = read_table(spark, data_dir, "previous_application")
    encoded_df, indicators = encode.one_hot_encode(
        applications, previous.CATEGORY_COLUMNS
    )
    stored_df = write_table(encoded_df, folder, "previous_application_encoded")

    lookup_rows = [
        (position, *indicator) for position, indicator in enumerate(indicators)
    ]
    lookup_df = create_local_dataframe(
        spark,
        lookup_rows,
        "position int, name string, source_column string, value string",
    )
    write_table(lookup_df.coalesce(1), folder, "indicators")
    indicators_sql = ", ".join(quote(indicator.name) for indicator in indicators)
    return stored_df.selectExpr(LOAN_ID, f"array({indicators_sql}) AS indicators")


def _read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return previous.loans(read_table(spark, data_dir, "previous_application"))


def _read_loans_with_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = read_tables(
        spark, data_dir, "previous_application", "installments_payments"
    )
    return previous.loans(previous.with_repayments(*inputs))
