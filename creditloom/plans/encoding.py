"""Categorical encoding metadata for feature tables."""

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from creditloom.functions.names import Sql, quote
from creditloom.operators.columns import derive_columns, find_columns, require_columns
from creditloom.operators.encode import CODES_SCHEMA, Indicator, apply_label_codes
from creditloom.sources.schemas import LOAN_ID
from creditloom.storage import join_path, read_json, table_path, write_json, write_table

_CODES_TABLE = "category_codes"
_COLUMNS_FILE = "category_columns.json"


@dataclass(frozen=True)
class Encoding:
    """Label ``codes`` for the ``categorical`` columns, and the indicators that define share columns, keyed by prefix.

    Both are fitted on the data, so the same code or column name may refer to different categories
    in a model's training table and in the table being scored.
    """

    categorical: list[str]
    codes: DataFrame
    shares: dict[str, list[Indicator]] = field(default_factory=dict)

    def save(self, directory: str) -> None:
        """Save the encoding alongside its feature table or model."""
        write_table(self.codes, directory, _CODES_TABLE)
        metadata = {"categorical": self.categorical, "shares": self.shares}
        write_json(
            self.codes.sparkSession, join_path(directory, _COLUMNS_FILE), metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Encoding":
        """Load an encoding written by :meth:`save`."""
        metadata = read_json(spark, join_path(directory, _COLUMNS_FILE))
        codes = spark.read.schema(CODES_SCHEMA).parquet(
            table_path(directory, _CODES_TABLE)
        )
        shares = {
            prefix: list(map(Indicator._make, entries))
            for prefix, entries in metadata["shares"].items()
        }
        return cls(metadata["categorical"], codes, shares)

    def apply(self, df: DataFrame) -> DataFrame:
        """Label-encode the categorical columns that are still strings. Supports streaming DataFrames."""
        string_columns = [
            name
            for name in find_columns(df, of_type=StringType)
            if name in self.categorical
        ]
        return (
            apply_label_codes(df, self.codes, string_columns) if string_columns else df
        )

    def translate(self, df: DataFrame, source: "Encoding") -> DataFrame:
        """Convert a DataFrame from the ``source`` encoding to this encoding."""
        require_columns(df, self.categorical)
        source_codes = source.codes.selectExpr(
            "column_name", "category", "string(code) AS _theirs"
        )
        code_mapping = derive_columns(
            self.codes.join(source_codes, ["column_name", "category"]),
            {"category": "_theirs"},
        )
        return derive_columns(
            apply_label_codes(df, code_mapping, self.categorical),
            self._shares_from(source),
        )

    def share_list(self, prefix: str, columns: Collection[str]) -> Sql:
        """Build a SQL array of the shares for ``columns``, sorted by column and value; empty for rows with no history."""
        sorted_indicators = sorted(
            self.shares[prefix],
            key=lambda indicator: (indicator.column, indicator.value),
        )
        share_columns = ", ".join(
            quote(indicator.share_column(prefix))
            for indicator in sorted_indicators
            if indicator.column in columns
        )
        return f"array_compact(cast(array({share_columns}) AS array<double>))"

    def _shares_from(self, source: "Encoding") -> dict[str, Sql]:
        share_exprs = {}
        for prefix, indicators in self.shares.items():
            source_columns = {
                (indicator.column, indicator.value): quote(
                    indicator.share_column(prefix)
                )
                for indicator in source.shares[prefix]
            }
            default_share = f"if({prefix}{LOAN_ID}_nunique IS NULL, NULL, 0D)"
            for target in indicators:
                share_exprs[target.share_column(prefix)] = source_columns.get(
                    (target.column, target.value), default_share
                )
        return share_exprs
