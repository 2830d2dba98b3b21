"""The feature matrix: one row per applicant, built from the application and all five history sources."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.arithmetic import safe_divide
from creditloom.functions.names import Sql
from creditloom.operators.aggregate import Segment, aggregate
from creditloom.operators.columns import derive_columns, alias_expressions, summarize
from creditloom.operators.encode import with_share_columns
from creditloom.operators.joins import join_all, join_wide
from creditloom.plans import application, bureau, pos, previous
from creditloom.plans.blocks import Blocks
from creditloom.plans.encoding import Encoding
from creditloom.session import run_actions_concurrently
from creditloom.sources.schemas import APPLICANT_ID
from creditloom.storage import join_path, read_json, table_path, write_json, write_table

MATRIX_TABLE = "feature_matrix"
_MANIFEST = "feature_matrix.json"

# Each ratio divides a history aggregate by a current application value, even if its name suggests the inverse.
CROSS_TABLE_RATIOS: dict[str, Sql] = {
    "bureau_income_credit_ratio": safe_divide(
        "bureau_amt_credit_sum_mean", "amt_income_total"
    ),
    "bureau_active_credit_to_income_ratio": safe_divide(
        "bureau_active_amt_credit_sum_sum", "amt_income_total"
    ),
    **{
        f"current_to_approved_credit_{statistic}_ratio": safe_divide(
            f"approved_amt_credit_{statistic}", "amt_credit"
        )
        for statistic in ("min", "max", "mean")
    },
    **{
        f"current_to_approved_annuity_{statistic}_ratio": safe_divide(
            f"approved_amt_annuity_{statistic}", "amt_annuity"
        )
        for statistic in ("max", "mean")
    },
    **{
        f"payment_{statistic}_to_annuity_ratio": safe_divide(
            f"ins_amt_payment_{statistic}", "amt_annuity"
        )
        for statistic in ("min", "max", "mean")
    },
    **{
        f"cta_credit_to_annuity_{statistic}_ratio": safe_divide(
            f"approved_credit_to_annuity_ratio_{statistic}", "credit_to_annuity_ratio"
        )
        for statistic in ("max", "mean")
    },
    "days_decision_mean_to_birth": safe_divide(
        "approved_days_decision_mean", "days_birth"
    ),
    "days_credit_mean_to_birth": safe_divide("bureau_days_credit_mean", "days_birth"),
    "days_decision_mean_to_employed": safe_divide(
        "approved_days_decision_mean", "days_employed"
    ),
    "days_credit_mean_to_employed": safe_divide(
        "bureau_days_credit_mean", "days_employed"
    ),
}


@dataclass(frozen=True)
class FeatureTable:
    """Numeric features per applicant, with the encoding metadata for category codes and share columns."""

    rows: DataFrame
    encoding: Encoding


def cross_table_ratios(
    applicants: DataFrame,
    bureau_loans: DataFrame,
    previous_applications: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Compute only the 16 cross-table ratios, using just the aggregates they depend on."""
    credit = Segment("bureau_", {"amt_credit_sum": ["mean"], "days_credit": ["mean"]})
    active_credit = Segment(
        "bureau_active_", {"amt_credit_sum": ["sum"]}, bureau.IS_ACTIVE
    )
    history_features = [
        bureau.aggregate_per_applicant(bureau_loans, [credit, active_credit]),
        previous.per_applicant(
            previous.loans(previous_applications), previous.APPROVED
        ),
        aggregate(
            payments,
            [APPLICANT_ID],
            [Segment("ins_", {"amt_payment": ["min", "max", "mean"]})],
        ),
    ]
    joined = join_all(
        derive_columns(applicants, application.RATIO_FEATURES),
        history_features,
        APPLICANT_ID,
    )
    return joined.selectExpr(APPLICANT_ID, *alias_expressions(CROSS_TABLE_RATIOS))


def build_matrix(
    blocks: Blocks, folder: str, version: str | None = None
) -> FeatureTable:
    """Build the matrix from materialized blocks and write it to ``folder`` as ``version``, overwriting any existing one.

    Values that depend on the full applicant population are computed here: category codes, share columns,
    peer statistics and loan-length means. No raw input is read.
    """
    applicants = blocks.applicants
    spark = blocks.applicants.sparkSession
    _, enriched_applicants, codes, previous_indicators, pos_indicators, loan_lengths = (
        run_actions_concurrently(
            spark,
            lambda: require_unique_key(
                applicants, APPLICANT_ID, "applicant", "applications"
            ),
            lambda: application.with_peer_features(applicants),
            lambda: application.category_codes(applicants),
            lambda: previous.find_shares(blocks.previous_shares),
            lambda: pos.infer_share_indicators(blocks.pos_shares),
            lambda: bureau.build_loan_length_features(blocks.bureau_loans),
        )
    )
    share_indicators = {
        previous.PREFIX: previous_indicators,
        pos.PREFIX: pos_indicators,
    }
    encoding = Encoding(
        application.get_categorical_columns(applicants), codes, share_indicators
    )
    history_features = [
        blocks.bureau,
        loan_lengths,
        with_share_columns(
            blocks.previous,
            blocks.previous_shares,
            APPLICANT_ID,
            previous.PREFIX,
            previous_indicators,
        ),
        with_share_columns(
            blocks.pos, blocks.pos_shares, APPLICANT_ID, pos.PREFIX, pos_indicators
        ),
        blocks.payments,
        blocks.cards,
    ]
    joined = join_wide(
        application.encode(enriched_applicants, codes),
        history_features,
        APPLICANT_ID,
        CROSS_TABLE_RATIOS,
    )

    manifest_path = join_path(folder, _MANIFEST)
    write_json(spark, manifest_path, None)
    run_actions_concurrently(
        spark,
        lambda: write_table(joined, folder, MATRIX_TABLE),
        lambda: encoding.save(folder),
    )
    write_json(spark, manifest_path, {"version": version})
    return load_matrix(spark, folder)


def get_stored_version(spark: SparkSession, folder: str) -> str | None:
    """Return the version of the matrix in ``folder``, or ``None`` if :func:`build_matrix` did not complete."""
    manifest = read_json(spark, join_path(folder, _MANIFEST))
    return manifest and manifest["version"]


def load_matrix(spark: SparkSession, folder: str) -> FeatureTable:
    """Load the matrix written by :func:`build_matrix`."""
    if read_json(spark, join_path(folder, _MANIFEST)) is None:
        raise FileNotFoundError(f"no finished feature matrix in {folder}")
    return FeatureTable(
        spark.read.parquet(table_path(folder, MATRIX_TABLE)),
        Encoding.load(spark, folder),
    )


def require_unique_key(
    df: DataFrame, key: str, entity_label: str, records_label: str
) -> None:
    """Raise ``ValueError`` if ``key`` has duplicate values. The labels are used in the error message."""
    for value, count in (
        summarize(df, [key], {"rows": "count(1)"}).where("rows > 1").take(1)
    ):
        raise ValueError(f"{entity_label} {value} has {count} {records_label}")
