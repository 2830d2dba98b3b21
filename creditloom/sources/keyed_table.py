"""Merge-on-read upserts on plain Parquet directories."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from creditloom.functions.names import Sql, quote
from creditloom.operators.columns import (
    derive_columns,
    prefix_columns,
    select_columns,
    union_by_name,
)
from creditloom.operators.joins import look_up
from creditloom.session import create_local_dataframe
from creditloom.storage import join_path, is_committed, list_names, materialize

_SNAPSHOT = "snapshot"
_CHANGE = "change"
_DELETED = "_deleted"
_VERSION = "_version"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer Parquet table with one row per non-null key.

    An upsert writes only the changed rows to a new version directory, and readers merge them with the
    latest snapshot. Committed data is immutable and uncommitted directories are ignored, so a
    job can safely be interrupted at any time. After ``max_changes`` upserts the table is compacted into
    a new snapshot; older versions are no longer read and are left to the owner's retention policy.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    max_changes: int = 16

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        version_dirs = self._live_folders()
        if not version_dirs:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(_DELETED, BooleanType())])
        )
        version_dfs = [
            derive_columns(
                reader.parquet(join_path(self.folder, name)), {_VERSION: str(version)}
            )
            for version, name in enumerate(version_dirs)
        ]
        merged_df = union_by_name(version_dfs).where(f"NOT {_DELETED}")
        if len(version_dfs) > 1:
            changed_keys_df = prefix_columns(
                select_columns(union_by_name(version_dfs[1:]), [*self.keys, _VERSION]),
                "_later",
            )
            key_condition = " AND ".join(
                f"{quote(key)} = {quote('_later' + key)}" for key in self.keys
            )
            merged_df = merged_df.join(
                changed_keys_df,
                F.expr(f"{key_condition} AND {_VERSION} < _later{_VERSION}"),
                "left_anti",
            )
        return select_columns(merged_df, self.schema.names)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table contents by writing ``rows`` as a new snapshot."""
        self._write(derive_columns(rows, {_DELETED: "false"}), _SNAPSHOT)

    def upsert(self, rows: DataFrame, delete_where: Sql | None = None) -> None:
        """Upsert ``rows`` (one per key), deleting the keys of rows that match ``delete_where``.

        Replaying the latest upsert, as a restarted job does, is idempotent.
        """
        changes_df = derive_columns(
            rows, {_DELETED: f"({delete_where or 'false'}) IS TRUE"}
        )
        if delete_where is not None:
            # Write tombstones only for existing keys, so a small table stays small on disk.
            existing_keys_df = derive_columns(
                select_columns(self.read(), self.keys), {"_stored": "true"}
            )
            changes_df = look_up(
                materialize(changes_df, "changes"), existing_keys_df, self.keys
            ).where(f"NOT {_DELETED} OR _stored")
        self._write(changes_df, _CHANGE)
        if len(self._live_folders()) > self.max_changes:
            self.replace(self.read())

    def _write(self, rows: DataFrame, version_type: str) -> None:
        next_version = (
            max((int(name.split("-")[0]) for name in self._all_folders()), default=0)
            + 1
        )
        select_columns(rows, [*self.schema.names, _DELETED]).write.parquet(
            join_path(self.folder, f"{next_version:010d}-{version_type}")
        )

    def _all_folders(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, self.folder)
            if name.endswith((_SNAPSHOT, _CHANGE))
        ]

    def _live_folders(self) -> list[str]:
        """List the latest committed snapshot and the committed changes after it, oldest first."""
        live_dirs = []
        for name in reversed(self._all_folders()):
            if is_committed(self.spark, join_path(self.folder, name)):
                live_dirs.insert(0, name)
                if name.endswith(_SNAPSHOT):
                    break
        return live_dirs
