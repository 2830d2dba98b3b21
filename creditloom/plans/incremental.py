"""Incremental updates of stored tables from new deliveries. Every step is idempotent."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.aggregate import Segment
from creditloom.operators.columns import derive_columns, select_columns
from creditloom.operators.joins import look_up, semi_join
from creditloom.operators.ordered import get_latest_rows
from creditloom.operators.rollup import (
    combine_partials,
    finalize_partials,
    compute_partials,
)
from creditloom.plans.installments import with_lateness_metrics
from creditloom.session import create_local_dataframe
from creditloom.sources.deliveries import OK, validate_lines
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID, LOAN_ID, SCHEMAS
from creditloom.storage import (
    join_path,
    list_names,
    materialize,
    read_json,
    table_path,
    write_json,
    write_table,
)

_BUREAU_COLUMNS = SCHEMAS["bureau"].names
# Rows from the initial load have a null line_id, so a delivered line with the same report day takes precedence.
_REPORT_ORDER_COLUMNS = ("days_credit_update", "line_id")
_DELIVERY_RANGE_AGGS = {
    "first_delivery": "min(first_delivery)",
    "last_delivery": "max(last_delivery)",
}

INCREMENTAL_SEGMENTS = [
    Segment(
        "ins_",
        {
            LOAN_ID: ["size", "nunique"],
            "amt_payment": ["min", "max", "mean", "sum"],
            "days_entry_payment": ["max"],
            "dpd": ["max", "mean", "var"],
        },
    )
]


def validate_bureau_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate delivered lines against the bureau schema. The loan and applicant IDs are required."""
    return validate_lines(
        lines, SCHEMAS["bureau"], required=[BUREAU_LOAN_ID, APPLICANT_ID]
    )


def get_valid_reports(lines: DataFrame) -> DataFrame:
    """Return the valid lines as bureau loan records with their ``line_id``."""
    return select_columns(
        validate_bureau_lines(lines).where(f"verdict = '{OK}'"),
        [*_BUREAU_COLUMNS, "line_id"],
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate to the latest report per loan, breaking same-day ties by the highest ``line_id``."""
    return get_latest_rows(reports, [BUREAU_LOAN_ID], _REPORT_ORDER_COLUMNS)


def open_bureau_table(bureau: DataFrame, directory: str) -> KeyedTable:
    """Open the stored loan table, initializing it from ``bureau`` if it does not exist."""
    initial_df = derive_columns(bureau, {"line_id": "bigint(NULL)", "origin": "'kept'"})
    table = KeyedTable(
        bureau.sparkSession, directory, initial_df.schema, [BUREAU_LOAN_ID]
    )
    if not table.exists():
        table.replace(initial_df)
    return table


def upsert_bureau_reports(table: KeyedTable, lines: DataFrame) -> None:
    """Upsert the valid reports that are newer than the stored ones.

    Each stored row records its source ``line_id``, so the result is independent of delivery order.
    """
    version_expr = f"struct({', '.join(_REPORT_ORDER_COLUMNS)})"
    stored_versions = table.read().selectExpr(
        BUREAU_LOAN_ID, f"{version_expr} AS _stored_age", "origin"
    )
    latest_reports = materialize(
        get_latest_reports(get_valid_reports(lines)), "reports"
    )
    candidates = look_up(latest_reports, stored_versions, [BUREAU_LOAN_ID])
    updates = candidates.where(f"origin IS NULL OR {version_expr} > _stored_age").drop(
        "_stored_age"
    )
    table.upsert(
        derive_columns(
            updates,
            {"origin": "if(origin IN ('kept', 'updated'), 'updated', 'inserted')"},
        )
    )


@dataclass(frozen=True)
class RepaymentFeatureStore:
    """Per-applicant repayment features, updated incrementally from numbered payment deliveries.

    Each delivery is processed once and persisted as per-loan partial aggregates. A refresh merges
    only the partials of applicants in the new delivery and never rereads earlier payments. When the
    number of partial tables exceeds ``max_part_tables``, they are compacted to one row per loan. Tables
    superseded by compaction are no longer read; deleting them is left to the owner's retention policy.
    """

    spark: SparkSession
    folder: str
    max_part_tables: int = 16

    def read(self) -> DataFrame:
        """Return the features, with each applicant's ``first_delivery`` and ``last_delivery``."""
        return self._features.read()

    def apply(self, payments: DataFrame, delivery: int) -> None:
        """Merge a delivery into the store. Reapplying the same delivery number is a no-op."""
        applied_deliveries, table_names = self._state()
        if delivery in applied_deliveries:
            return
        partials_dir, table_names = join_path(self.folder, "loan_parts"), [
            *table_names,
            f"delivery_{delivery}",
        ]
        new_partials = write_table(
            _compute_loan_partials(payments, delivery), partials_dir, table_names[-1]
        )
        all_partials = self.spark.read.schema(new_partials.schema).parquet(
            *(table_path(partials_dir, name) for name in table_names)
        )
        if applied_deliveries:
            self._features.upsert(
                _finalize_features(
                    semi_join(all_partials, new_partials, [APPLICANT_ID])
                )
            )
        else:
            self._features.replace(_finalize_features(all_partials))
        if len(table_names) > self.max_part_tables:
            table_names = [f"compacted_{delivery}"]
            write_table(
                combine_partials(
                    all_partials, [APPLICANT_ID, LOAN_ID], _DELIVERY_RANGE_AGGS
                ),
                partials_dir,
                table_names[0],
            )
        log_entry_path = join_path(
            self.folder, "log", f"{len(applied_deliveries):010d}.json"
        )
        write_json(
            self.spark, log_entry_path, [[*applied_deliveries, delivery], table_names]
        )

    def _state(self) -> tuple[list[int], list[str]]:
        """Return the applied delivery numbers and partial table names from the latest complete log entry."""
        log_dir = join_path(self.folder, "log")
        entries = (
            read_json(self.spark, join_path(log_dir, name))
            for name in reversed(list_names(self.spark, log_dir))
        )
        return next(filter(None, entries), ([], []))

    @cached_property
    def _features(self) -> KeyedTable:
        empty_payments = create_local_dataframe(
            self.spark, [], SCHEMAS["installments_payments"]
        )
        schema = _finalize_features(_compute_loan_partials(empty_payments, 0)).schema
        return KeyedTable(
            self.spark, join_path(self.folder, "features"), schema, [APPLICANT_ID]
        )


def _compute_loan_partials(payments: DataFrame, delivery: int) -> DataFrame:
    partials = compute_partials(
        with_lateness_metrics(payments), [APPLICANT_ID, LOAN_ID], INCREMENTAL_SEGMENTS
    )
    return derive_columns(
        partials, dict.fromkeys(_DELIVERY_RANGE_AGGS, f"bigint({delivery})")
    )


def _finalize_features(partials: DataFrame) -> DataFrame:
    return finalize_partials(
        partials, [APPLICANT_ID], INCREMENTAL_SEGMENTS, _DELIVERY_RANGE_AGGS
    )
