"""Portfolio and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.inputs import read_applicants, read_labelled_applicants
from creditloom.model.metrics import approx_auc, roc_auc
from creditloom.operators.columns import to_long
from creditloom.plans import portfolio
from creditloom.plans.integrity import build_integrity_report
from creditloom.sources.schemas import EXTERNAL_SCORES, TARGET
from creditloom.sources.tables import read_inputs, read_table, read_tables

_HISTORY_FLAGS = {
    "has_bureau": "bureau",
    "has_previous": "previous_application",
    "has_pos": "pos_cash_balance",
    "has_payments": "installments_payments",
    "has_card": "credit_card_balance",
}

# Negate the external scores because a lower score means higher risk.
_EXTERNAL_RISKS = {name: f"-{name}" for name in EXTERNAL_SCORES}


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the applicant count and default rate for each application category and age band."""
    return portfolio.default_rate_by_segment(read_applicants(spark, data_dir))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applicant counts by available credit history, and the default rate of thin-file applicants."""
    histories = {
        flag: read_table(spark, data_dir, table)
        for flag, table in _HISTORY_FLAGS.items()
    }
    return portfolio.history_coverage(read_applicants(spark, data_dir), histories)


def applicant_total_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each applicant's total debt to this and other lenders, relative to income."""
    debt_tables = (
        "bureau",
        "previous_application",
        "installments_payments",
        "credit_card_balance",
    )
    return portfolio.compute_total_exposure(
        read_applicants(spark, data_dir), *read_tables(spark, data_dir, *debt_tables)
    )


def approx_loan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly counts of open loans, borrowers and delinquent borrowers across loans and cards."""
    return portfolio.approx_monthly_counts(
        *read_tables(spark, data_dir, "pos_cash_balance", "credit_card_balance")
    )


def input_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned records, duplicate rows and restated months in every history table."""
    return build_integrity_report(read_inputs(spark, data_dir))


def external_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each external score, overall and by education level."""
    segment_expr = "explode(array_compact(array('all', concat('education:', name_education_type)))) AS segment"
    segmented_df = read_labelled_applicants(spark, data_dir).selectExpr(
        TARGET, *EXTERNAL_SCORES, segment_expr
    )
    risk_scores = to_long(
        segmented_df, [TARGET, "segment"], _EXTERNAL_RISKS, "score_name", "risk"
    )
    return roc_auc(risk_scores, ["segment", "score_name"], "risk")


def approx_external_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tight, guaranteed bounds on each external score's AUC without ranking the rows."""
    return approx_auc(read_labelled_applicants(spark, data_dir), _EXTERNAL_RISKS)
