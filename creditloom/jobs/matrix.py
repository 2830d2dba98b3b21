"""Jobs that join applications with their history tables."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.names import quote
from creditloom.jobs import headline_columns
from creditloom.jobs.inputs import read_applicants
from creditloom.jobs.workspace import Workspace
from creditloom.operators.columns import derive_columns, find_columns, select_columns
from creditloom.operators.profile import narrow_types
from creditloom.plans import matrix, pos
from creditloom.plans.matrix_store import MatrixStore
from creditloom.session import WIDE_TABLE_SETTINGS, tuned
from creditloom.sources.schemas import APPLICANT_ID, TARGET
from creditloom.sources.tables import (
    LATER_EXPORT_PREFIX,
    Export,
    read_table,
    read_tables,
)
from creditloom.storage import resolve_output_dir, write_table


def cross_table_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratios between each applicant's bureau, approval and payment history and their current application."""
    histories = read_tables(
        spark, data_dir, "bureau", "previous_application", "installments_payments"
    )
    return matrix.cross_table_ratios(read_applicants(spark, data_dir), *histories)


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full feature matrix, one row per applicant, and return its headline columns."""
    return select_columns(
        Workspace.open(spark, data_dir, output_dir).rebuild_matrix().rows,
        headline_columns.MATRIX,
    )


def open_schema_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = LATER_EXPORT_PREFIX,
) -> DataFrame:
    """Write the matrix for the export whose tables start with ``prefix`` and report features from undeclared columns.

    Numeric columns pass through and string columns are encoded. ``extra_pos_shares`` lists the
    category shares of undeclared point-of-sale string columns.
    """
    workspace = Workspace.open(spark, data_dir, output_dir, prefix)
    feature_table = workspace.rebuild_matrix()
    shares_expr = feature_table.encoding.share_list(
        pos.PREFIX, workspace.export.undeclared("pos_cash_balance")
    )
    leading_columns = [
        APPLICANT_ID,
        TARGET,
        *workspace.export.undeclared("application_train"),
        "document_count",
        "new_doc_kurt",
    ]
    return feature_table.rows.selectExpr(
        *map(quote, leading_columns),
        f"{shares_expr} AS extra_pos_shares",
        *headline_columns.EACH_BLOCK,
    )


def add_export(
    spark: SparkSession, data_dir: str, output_dir: str, delivery: str, prefix: str = ""
) -> DataFrame:
    """Append an export's new applicants to the incremental matrix in ``output_dir`` and return its headline columns.

    ``delivery`` must be a unique batch name. Reapplying a name is a no-op.
    """
    feature_table = MatrixStore(spark, output_dir).add_export(
        delivery, Export(spark, data_dir, prefix, extra_columns=False)
    )
    return select_columns(feature_table.rows, headline_columns.MATRIX)


def add_bureau_reports(
    spark: SparkSession, data_dir: str, output_dir: str, delivery: str
) -> DataFrame:
    """Merge bureau CSV lines into the incremental matrix in ``output_dir`` and return its headline columns."""
    lines = read_table(spark, data_dir, "bureau_csv_lines")
    return select_columns(
        MatrixStore(spark, output_dir).add_bureau_reports(delivery, lines).rows,
        headline_columns.MATRIX,
    )


def feature_matrix_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = LATER_EXPORT_PREFIX,
) -> DataFrame:
    """Write the matrix, then refresh it incrementally with the export under ``prefix`` and the bureau reports.

    ``origin`` indicates whether an applicant came from the first export or the later one.
    """
    folder = resolve_output_dir(spark, output_dir, "matrix_store")
    add_export(spark, data_dir, folder, "first")
    add_export(spark, data_dir, folder, "later", prefix)
    matrix_df = add_bureau_reports(spark, data_dir, folder, "bureau")
    later_applicants = derive_columns(
        MatrixStore(spark, folder).applicants_of("later"), {"origin": "'later'"}
    )
    feature_columns = map(quote, find_columns(matrix_df, exclude=[APPLICANT_ID]))
    return matrix_df.join(later_applicants, APPLICANT_ID, "left").selectExpr(
        APPLICANT_ID, "coalesce(origin, 'first') AS origin", *feature_columns
    )


def narrow_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the matrix downcast to the smallest types that fit, and report each column's range and type."""
    workspace = Workspace.open(spark, data_dir, output_dir)
    matrix_df = workspace.matrix.rows
    with tuned(spark, WIDE_TABLE_SETTINGS):
        downcast_df, ranges = narrow_types(matrix_df)
        write_table(downcast_df, workspace.folder, "narrow_feature_matrix")
    return ranges
