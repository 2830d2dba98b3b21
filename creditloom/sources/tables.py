"""Read the lender's tables from Parquet or CSV files with headers, using their declared schemas."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from creditloom.functions.names import quote
from creditloom.operators.columns import (
    derive_columns,
    find_columns,
    select_columns,
    split_by_label,
)
from creditloom.session import map_concurrently
from creditloom.sources.csv_files import find_csv, read_csv
from creditloom.sources.schemas import (
    APPLICATION_TABLES,
    INPUT_SCHEMAS,
    SCHEMAS,
    TARGET,
)
from creditloom.storage import exists, get_path_fingerprint, list_names, table_path

Tables = dict[str, DataFrame]

# Table name prefix for a second export in the same directory.
LATER_EXPORT_PREFIX = "later_"

_TABLES_WITH_EXTRA_COLUMNS = (*APPLICATION_TABLES, "pos_cash_balance")


def locate_table(spark: SparkSession, folder: str, name: str) -> str:
    """Find ``<folder>/<name>.parquet``, falling back to ``<folder>/<name>.csv``."""
    if exists(spark, table_path(folder, name)):
        return table_path(folder, name)
    try:
        return find_csv(spark, folder, name)
    except FileNotFoundError:
        raise FileNotFoundError(
            f"{folder} holds neither {name}.parquet nor {name}.csv"
        ) from None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the declared columns of a table."""
    return _read(spark, locate_table(spark, folder, name), SCHEMAS[name])


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the given order."""
    return [read_table(spark, folder, name) for name in names]


def read_inputs(spark: SparkSession, folder: str) -> Tables:
    """Read the declared columns of all eight input tables."""
    return dict(
        zip(
            INPUT_SCHEMAS,
            map_concurrently(spark, partial(read_table, spark, folder), INPUT_SCHEMAS),
        )
    )


@dataclass(frozen=True)
class Export:
    """One export of the eight input tables, stored in ``folder`` with names that start with ``prefix``.

    Both application inputs may be combined in one ``applications`` table, where unlabelled rows have a null target.
    With ``extra_columns``, application and POS balance tables keep undeclared numeric, boolean and string columns.
    """

    spark: SparkSession
    folder: str
    prefix: str = ""
    extra_columns: bool = True

    def read(self, name: str) -> DataFrame:
        """Read one input table."""
        keep_extra = self.extra_columns and name in _TABLES_WITH_EXTRA_COLUMNS
        if not (name in APPLICATION_TABLES and self._has_one_application_table):
            return _read(self.spark, self._paths[name], SCHEMAS[name], keep_extra)
        applications_df = _read(
            self.spark, self._paths[name], SCHEMAS["application_train"], keep_extra
        )
        labelled_df, unlabelled_df = split_by_label(applications_df, TARGET)
        return (
            labelled_df if TARGET in SCHEMAS[name].names else unlabelled_df.drop(TARGET)
        )

    def is_csv(self, name: str) -> bool:
        """Return whether the input is CSV, which is parsed again on every scan."""
        return _is_csv(self._paths[name])

    def version(self, name: str) -> list:
        """Return a fingerprint that changes whenever the input does."""
        return [
            self._paths[name],
            *get_path_fingerprint(self.spark, self._paths[name]),
            self.extra_columns,
        ]

    def undeclared(self, name: str) -> list[str]:
        """List the input's columns that are not in its declared schema."""
        return find_columns(self.read(name), exclude=SCHEMAS[name].names)

    @cached_property
    def _has_one_application_table(self) -> bool:
        table_names = {
            name.lower().rpartition(".")[0]
            for name in list_names(self.spark, self.folder)
        }
        return f"{self.prefix}applications".lower() in table_names

    @cached_property
    def _paths(self) -> dict[str, str]:
        source_tables = {name: name for name in INPUT_SCHEMAS}
        if self._has_one_application_table:
            source_tables |= dict.fromkeys(APPLICATION_TABLES, "applications")
        return {
            name: locate_table(self.spark, self.folder, self.prefix + table)
            for name, table in source_tables.items()
        }


def _is_csv(path: str) -> bool:
    return path.lower().endswith(".csv")


def _read(
    spark: SparkSession, path: str, schema: StructType, keep_extra: bool = False
) -> DataFrame:
    if _is_csv(path):
        df = read_csv(spark, path, schema, keep_extra=keep_extra)
    else:
        file_schema = spark.read.parquet(path).schema if keep_extra else []
        extra_fields = [
            field for field in file_schema if field.name.lower() not in schema.names
        ]
        df = spark.read.schema(StructType([*schema, *extra_fields])).parquet(path)
    if not keep_extra:
        return df
    df = derive_columns(
        df,
        {name: f"int({quote(name)})" for name in find_columns(df, of_type=BooleanType)},
    )
    return select_columns(df, find_columns(df, of_type=NumericType | StringType))
