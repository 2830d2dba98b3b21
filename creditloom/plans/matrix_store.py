"""Incremental feature matrix updates from deliveries of new exports and bureau loan reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.columns import select_columns, union_by_name
from creditloom.operators.joins import distinct_keys, semi_join
from creditloom.plans import bureau
from creditloom.plans.blocks import Blocks, materialize_blocks
from creditloom.plans.incremental import get_latest_reports, get_valid_reports
from creditloom.plans.matrix import (
    FeatureTable,
    build_matrix,
    load_matrix,
    require_unique_key,
    get_stored_version,
)
from creditloom.session import map_concurrently
from creditloom.sources.schemas import (
    APPLICANT_ID,
    BUREAU_LOAN_ID,
    INPUT_SCHEMAS,
    SCHEMAS,
)
from creditloom.sources.tables import Export
from creditloom.storage import (
    StageCache,
    join_path,
    compute_cache_key,
    list_names,
    materialize,
    read_json,
    table_path,
    write_json,
    write_table,
)

_EXPORTS, _REPORTS = "exports", "reports"
_DELIVERY_MANIFEST = "received.json"


@dataclass(frozen=True)
class MatrixStore:
    """Single-writer store in ``folder`` for the feature matrix and the data from each named delivery.

    The matrix always matches a full rebuild from all deliveries, regardless of arrival order. Ingestion
    is idempotent by delivery name, and an interrupted delivery resumes from its completed blocks.
    """

    spark: SparkSession
    folder: str

    def add_export(self, name: str, export: Export) -> FeatureTable:
        """Ingest an export without rereading earlier raw inputs. Exports must not share applicants or loans."""
        if name not in self._received(_EXPORTS):
            folder = join_path(self.folder, _EXPORTS, name)
            versions = {t: export.version(t) for t in INPUT_SCHEMAS}
            inputs = {table: export.read(table) for table in INPUT_SCHEMAS}
            blocks = materialize_blocks(
                inputs, StageCache(self.spark, folder, versions)
            )
            if existing_blocks := [
                self._blocks(export_name) for export_name in self._received(_EXPORTS)
            ]:
                self._require_disjoint(Blocks.stacked([*existing_blocks, blocks]))
            write_json(self.spark, join_path(folder, _DELIVERY_MANIFEST), versions)
        return self._refreshed()

    def add_bureau_reports(self, name: str, lines: DataFrame) -> FeatureTable:
        """Upsert bureau reports. Each loan takes its values, including its applicant, from its latest valid report."""
        if name not in self._received(_REPORTS):
            write_table(
                get_latest_reports(get_valid_reports(lines)),
                join_path(self.folder, _REPORTS, name),
                _REPORTS,
            )
            write_json(
                self.spark,
                join_path(self.folder, _REPORTS, name, _DELIVERY_MANIFEST),
                True,
            )
        return self._refreshed()

    def applicants_of(self, export_name: str) -> DataFrame:
        """Return the applicant IDs in the given export."""
        return self._blocks(export_name).applicants.select(APPLICANT_ID)

    def _refreshed(self) -> FeatureTable:
        exports = self._received(_EXPORTS)
        reports = self._received(_REPORTS)
        if not exports:
            raise FileNotFoundError(f"{self.folder} holds no export yet")
        version = compute_cache_key(exports, reports)
        if get_stored_version(self.spark, self.folder) == version:
            return load_matrix(self.spark, self.folder)
        blocks = Blocks.stacked([self._blocks(name) for name in exports])
        if reports:
            paths = (
                table_path(join_path(self.folder, _REPORTS, name), _REPORTS)
                for name in reports
            )
            blocks = _apply_bureau_reports(blocks, self.spark.read.parquet(*paths))
        return build_matrix(blocks, self.folder, version)

    def _received(self, kind: str) -> list[str]:
        folder = join_path(self.folder, kind)
        delivery_names = list_names(self.spark, folder)
        return [
            name
            for name in delivery_names
            if read_json(self.spark, join_path(folder, name, _DELIVERY_MANIFEST))
        ]

    def _blocks(self, export_name: str) -> Blocks:
        """Load an ingested export's blocks. All are already materialized, so no inputs are needed."""
        folder = join_path(self.folder, _EXPORTS, export_name)
        return materialize_blocks(
            {},
            StageCache(
                self.spark,
                folder,
                read_json(self.spark, join_path(folder, _DELIVERY_MANIFEST)),
            ),
        )

    def _require_disjoint(self, blocks: Blocks) -> None:
        summaries = [
            blocks.applicants,
            blocks.bureau,
            blocks.previous,
            blocks.pos,
            blocks.payments,
            blocks.cards,
        ]
        map_concurrently(
            self.spark,
            lambda block: require_unique_key(
                block, APPLICANT_ID, "applicant", "exports"
            ),
            summaries,
        )
        require_unique_key(
            blocks.bureau_loans, BUREAU_LOAN_ID, "bureau loan", "exports"
        )


def _apply_bureau_reports(blocks: Blocks, reports: DataFrame) -> Blocks:
    """Upsert the reported loans and recompute bureau features only for their previous and current applicants."""
    columns = SCHEMAS["bureau"].names
    existing_loans = materialize(
        semi_join(blocks.bureau_loans, reports, [BUREAU_LOAN_ID]), "former_loans"
    )
    latest_reports = get_latest_reports(
        union_by_name([select_columns(existing_loans, columns), reports])
    ).drop("line_id")
    monthly_stats = existing_loans.drop(
        *(name for name in columns if name != BUREAU_LOAN_ID)
    )
    updated_loans = materialize(
        bureau.build_loan_metrics(
            latest_reports.join(monthly_stats, BUREAU_LOAN_ID, "left")
        ),
        "current_loans",
    )
    loans = blocks.bureau_loans.join(
        updated_loans, BUREAU_LOAN_ID, "left_anti"
    ).unionByName(updated_loans)
    affected_ids = materialize(
        distinct_keys(existing_loans.unionByName(updated_loans), [APPLICANT_ID]),
        "owners",
    )
    recomputed = materialize(
        bureau.build_applicant_features(semi_join(loans, affected_ids, [APPLICANT_ID])),
        "changed_applicants",
    )
    unchanged = blocks.bureau.join(affected_ids, APPLICANT_ID, "left_anti")
    return blocks._replace(bureau_loans=loans, bureau=unchanged.unionByName(recomputed))
