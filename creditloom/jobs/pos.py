"""Feature jobs for the monthly balances of point-of-sale and cash loans."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs import headline_columns
from creditloom.operators.columns import select_columns
from creditloom.plans import pos
from creditloom.sources.tables import read_table
from creditloom.storage import write_result

_POS_TABLE = "pos_cash_balance"


def pos_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate arrears and loan status per applicant across all months."""
    return pos.build_overall_features(read_table(spark, data_dir, _POS_TABLE))


def pos_loan_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan completion, early repayment and remaining instalment features per applicant."""
    return pos.build_completion_features(read_table(spark, data_dir, _POS_TABLE))


def pos_recent_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of past-due months across each applicant's three loans with the highest IDs."""
    return pos.build_recent_late_features(read_table(spark, data_dir, _POS_TABLE))


def pos_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all point-of-sale and cash loan features per applicant and return the columns common to all datasets."""
    features = pos.features(read_table(spark, data_dir, _POS_TABLE))
    return select_columns(
        write_result(features, output_dir, "pos_features"), headline_columns.POS
    )
