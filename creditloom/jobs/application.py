"""Jobs for current loan applications."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.names import Sql
from creditloom.jobs.inputs import read_applicants
from creditloom.operators.columns import find_columns, alias_expressions, select_columns
from creditloom.plans import application
from creditloom.sources.schemas import APPLICANT_ID
from creditloom.storage import write_result


def application_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid applications with sentinel values replaced by null and unused input columns dropped."""
    applicants = read_applicants(spark, data_dir)
    return select_columns(
        applicants, find_columns(applicants, exclude=application.UNUSED_INPUTS)
    )


def application_documents_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's document count, document flag kurtosis and age bucket."""
    applicants = read_applicants(spark, data_dir)
    return applicants.selectExpr(
        APPLICANT_ID,
        *alias_expressions(application.build_document_and_age_expressions(applicants))
    )


def application_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive seven features from the three external credit scores, which are often partly missing."""
    return _select_applicant_features(
        spark, data_dir, application.EXTERNAL_SCORE_FEATURES
    )


def application_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eleven affordability and stability ratios per applicant."""
    return _select_applicant_features(spark, data_dir, application.RATIO_FEATURES)


def application_peer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score, income and credit statistics for each applicant's peer group (job, education, age and gender)."""
    features = application.with_row_level_features(read_applicants(spark, data_dir))
    return select_columns(
        application.with_peer_features(features),
        [APPLICANT_ID, "age_range", *application.PEER_FEATURES],
    )


def approx_peer_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median external score and income per peer group in a single pass."""
    return application.estimated_peer_medians(
        application.with_row_level_features(read_applicants(spark, data_dir))
    )


def application_label_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the label-encoding table with each category's integer code and applicant count."""
    codes = application.category_codes(read_applicants(spark, data_dir))
    return write_result(
        codes.withColumnRenamed("rows", "applicants"),
        output_dir,
        "application_label_codes",
    )


def application_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cleaned applications as a numeric table with derived, peer-group and label-encoded features."""
    return write_result(
        application.features(read_applicants(spark, data_dir)),
        output_dir,
        "application_features",
    )


def _select_applicant_features(
    spark: SparkSession, data_dir: str, features: Mapping[str, Sql]
) -> DataFrame:
    return read_applicants(spark, data_dir).selectExpr(
        APPLICANT_ID, *alias_expressions(features)
    )
