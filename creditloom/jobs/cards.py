"""Jobs for monthly credit card statements."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.columns import select_columns
from creditloom.plans import cards
from creditloom.sources.tables import read_table
from creditloom.storage import write_result

_STATEMENTS_TABLE = "credit_card_balance"


def card_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statement's credit utilisation, payment coverage, cash withdrawal ratio and late-payment flag."""
    metrics = cards.with_month_metrics(read_table(spark, data_dir, _STATEMENTS_TABLE))
    return select_columns(
        metrics,
        [*cards.CARD_KEYS, "months_balance", "amt_receivable", *cards.MONTH_METRICS],
    )


def card_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate balances, drawings, payments and arrears across all statements per applicant."""
    return cards.build_overall_features(read_table(spark, data_dir, _STATEMENTS_TABLE))


def card_last_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum of the latest card balances per applicant."""
    return cards.aggregate_by_card(
        read_table(spark, data_dir, _STATEMENTS_TABLE), [], cards.LAST_BALANCE
    )


def card_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full history of each applicant's cards reported in the last 12, 24 and 48 months."""
    return cards.aggregate_by_card(
        read_table(spark, data_dir, _STATEMENTS_TABLE), cards.RECENT_SEGMENTS
    )


def card_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return all 58 card features per applicant."""
    return write_result(
        cards.features(read_table(spark, data_dir, _STATEMENTS_TABLE)),
        output_dir,
        "card_features",
    )
