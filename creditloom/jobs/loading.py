"""Jobs for ingestion, sampling, type downcasting and incremental table updates."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.inputs import DEBUG_ROWS, write_extracts
from creditloom.operators import profile
from creditloom.operators.aggregate import DAYS_PER_MONTH
from creditloom.operators.columns import derive_columns, select_columns, union_by_name
from creditloom.plans import incremental
from creditloom.session import map_concurrently
from creditloom.sources.csv_files import find_csv, read_csv
from creditloom.sources.deliveries import LINE_COLUMNS, OK, infer_field_types
from creditloom.sources.schemas import INPUT_SCHEMAS, SCHEMAS
from creditloom.sources.tables import Tables, read_inputs, read_table, read_tables
from creditloom.storage import join_path, resolve_output_dir, write_table


def import_csv_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the eight CSV files in ``data_dir`` into typed tables and profile every column.

    The job fails if a file or column is missing, or if a value does not match its declared type.
    """
    folder = resolve_output_dir(spark, output_dir, "typed_inputs")

    def read_input(name: str) -> DataFrame:
        return read_csv(spark, find_csv(spark, data_dir, name), INPUT_SCHEMAS[name])

    # Validate all files and headers before overwriting any table.
    inputs = dict(
        zip(INPUT_SCHEMAS, map_concurrently(spark, read_input, INPUT_SCHEMAS))
    )
    return profile.profile_column_counts(_write_tables(spark, inputs, folder))


def debug_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows: int = DEBUG_ROWS,
) -> DataFrame:
    """Write a small, deterministic extract of every input for trial runs and return the row count per ID."""
    folder = resolve_output_dir(spark, output_dir, "debug_extract")
    ids = union_by_name(
        extract.selectExpr(f"'{name}' AS table_name", f"{extract.columns[0]} AS id")
        for name, extract in write_extracts(
            spark, read_inputs(spark, data_dir), folder, rows
        ).items()
    )
    return (
        ids.groupBy("table_name", "id").count().withColumnRenamed("count", "row_count")
    )


def narrow_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every input downcast to the smallest numeric types that fit, and report each column's range and type."""
    inputs = read_inputs(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir, "narrow_types")

    def downcast_table(name: str) -> DataFrame:
        downcast_df, ranges = profile.narrow_types(inputs[name])
        write_table(downcast_df, folder, name)
        return ranges.selectExpr(f"'{name}' AS table_name", "*")

    return union_by_name(map_concurrently(spark, downcast_table, inputs))


def bureau_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid bureau CSV lines as typed rows and quarantine invalid lines with their rejection reason."""
    folder = resolve_output_dir(spark, output_dir, "bureau_csv_load")
    validated_lines = incremental.validate_bureau_lines(
        read_table(spark, data_dir, "bureau_csv_lines")
    )
    columns = SCHEMAS["bureau"].names
    tables = {
        "bureau_reports": select_columns(
            validated_lines.where(f"verdict = '{OK}'"), ["line_id", *columns]
        ),
        "bureau_quarantine": select_columns(
            validated_lines.where(f"verdict != '{OK}'"), [*LINE_COLUMNS, "verdict"]
        ),
    }
    valid_df, invalid_df = _write_tables(spark, tables, folder).values()
    return select_columns(
        union_by_name([derive_columns(valid_df, {"verdict": f"'{OK}'"}), invalid_df]),
        ["line_id", "verdict", *columns],
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each bureau CSV field from a full scan rather than a sample."""
    return infer_field_types(
        read_table(spark, data_dir, "bureau_csv_lines"), len(SCHEMAS["bureau"])
    )


def bureau_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming reports into a stored copy of the bureau table, keeping the latest report per loan."""
    loans, lines = read_tables(spark, data_dir, "bureau", "bureau_csv_lines")
    folder = resolve_output_dir(spark, output_dir, "bureau_upsert")
    table = incremental.open_bureau_table(loans, join_path(folder, "bureau_current"))
    incremental.upsert_bureau_reports(table, lines)
    return table.read().drop("line_id")


def installment_features_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_from_day: int = -DAYS_PER_MONTH,
) -> DataFrame:
    """Write repayment features for payments before ``new_from_day``, then merge newer payments incrementally.

    ``origin`` indicates whether the refresh kept, updated or inserted an applicant's row.
    """
    payments = read_table(spark, data_dir, "installments_payments")
    feature_store = incremental.RepaymentFeatureStore(
        spark, resolve_output_dir(spark, output_dir, "repayment_features")
    )
    is_new = f"days_entry_payment >= {new_from_day}"
    feature_store.apply(payments.where(f"({is_new}) IS NOT TRUE"), delivery=0)
    feature_store.apply(payments.where(is_new), delivery=1)
    origin_expr = "CASE WHEN last_delivery = 0 THEN 'kept' WHEN first_delivery = 0 THEN 'updated' ELSE 'inserted' END"
    return derive_columns(feature_store.read(), {"origin": origin_expr}).drop(
        "first_delivery", "last_delivery"
    )


def merge_payment_batch(
    spark: SparkSession, data_dir: str, output_dir: str, delivery: int
) -> DataFrame:
    """Merge the payments in ``data_dir`` into the repayment features in ``output_dir`` and return the changed rows.

    ``delivery`` is a batch number that must increase with each batch. Reapplying a number is a no-op.
    """
    feature_store = incremental.RepaymentFeatureStore(spark, output_dir)
    feature_store.apply(read_table(spark, data_dir, "installments_payments"), delivery)
    return feature_store.read().where(f"last_delivery = {delivery}")


def _write_tables(spark: SparkSession, tables: Tables, folder: str) -> Tables:
    return dict(
        zip(
            tables,
            map_concurrently(
                spark, lambda name: write_table(tables[name], folder, name), tables
            ),
        )
    )
