"""Input helpers shared by multiple jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.ordered import top_n_rows
from creditloom.plans import application
from creditloom.session import map_concurrently
from creditloom.sources.tables import read_table, read_tables
from creditloom.storage import write_table

DEBUG_ROWS = 30_000


def read_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the labelled and unlabelled applications."""
    return application.applicants(
        *read_tables(spark, data_dir, "application_train", "application_test")
    )


def read_labelled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the labelled applications."""
    return application.applicants(read_table(spark, data_dir, "application_train"))


def write_extracts(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    output_dir: str,
    num_rows: int = DEBUG_ROWS,
) -> dict[str, DataFrame]:
    """Write the first ``num_rows`` rows of each table, ordered by all columns. Tables are limited independently."""

    def write_extract(name: str) -> DataFrame:
        return write_table(
            top_n_rows(inputs[name], inputs[name].columns, num_rows), output_dir, name
        )

    return dict(zip(inputs, map_concurrently(spark, write_extract, inputs)))
