"""Model predictors and their encoding as the finite-valued feature vectors that Spark ML trees require."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from creditloom.functions.batches import pack_array, unpack_to_matrix
from creditloom.functions.names import Sql, quote
from creditloom.operators.columns import find_columns, summarize, to_long
from creditloom.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID, LOAN_ID, TARGET

FEATURES = "_features"

# About half of the matrix is null, so nulls are encoded as 0, which Spark's split search skips.
# True zeros become a tiny epsilon so trees can tell them from nulls. Infinities are clipped to finite extremes.
_ZERO, _FAR = 1e-300, 1e300
_FINITE = f"CASE WHEN x IS NULL OR isnan(x) THEN 0 WHEN x = 0 THEN {_ZERO} ELSE least(greatest(x, -{_FAR}), {_FAR}) END"


@dataclass(frozen=True)
class Predictors:
    """Predictor column ``names`` in vector order, and the codes seen in training for each categorical column.

    Each code maps to its own level; level 0 is reserved for unseen codes. Spark rejects a nominal feature with
    more levels than training rows, so features with more than ``max_unordered`` levels are treated as ordinal.
    """

    names: list[str]
    levels: dict[str, list[int]]
    max_unordered: int = 0

    @classmethod
    def of(cls, labelled: DataFrame, categorical: Sequence[str]) -> "Predictors":
        """Select all predictor columns and collect the distinct codes of each categorical one."""
        if not categorical:
            return cls(get_predictor_names(labelled), {})
        codes_df = to_long(
            labelled,
            [],
            {name: f"int({quote(name)})" for name in categorical},
            "name",
            "code",
        )
        code_counts = summarize(
            codes_df, ["name", "code"], {"rows": "count(1)"}
        ).collect()
        non_null_counts = [row for row in code_counts if row.code is not None]
        levels = {
            name: sorted(row.code for row in non_null_counts if row.name == name)
            for name in categorical
        }
        # Every model is trained on at least half of the labelled rows.
        return cls(
            get_predictor_names(labelled),
            levels,
            sum(row.rows for row in code_counts) // len(categorical) // 2,
        )

    def subset(self, names: Sequence[str]) -> "Predictors":
        """Return a copy restricted to the given predictors."""
        levels = {name: codes for name, codes in self.levels.items() if name in names}
        return Predictors(list(names), levels, self.max_unordered)

    def values(self) -> Sql:
        """Return a SQL expression that encodes a row's predictors as an array of finite doubles."""
        return f"transform(cast(array({', '.join(map(self._value, self.names))}) AS array<double>), x -> {_FINITE})"

    def vector(self, values_expr: Sql | None = None) -> Column:
        """Build the dense ``FEATURES`` vector column from ``values_expr``, which defaults to :meth:`values`."""
        return self._marked(array_to_vector(F.expr(values_expr or self.values())))

    def vectors(
        self,
        df: DataFrame,
        passthrough_cols: Sequence[str],
        feature_indices: Iterable[int],
    ) -> DataFrame:
        """Return ``passthrough_cols`` and a ``FEATURES`` vector of the predictors at ``feature_indices``.

        Other predictors are not read and are treated as null. The vector is sparse because the estimator
        checks every stored value on each pass over the data.
        """
        num_features = len(self.names)
        sorted_indices = np.array(sorted(feature_indices), np.int32)

        @F.arrow_udf(VectorUDT())
        def to_sparse(arrays: pa.Array) -> pa.Array:
            return _to_sparse_vectors(
                unpack_to_matrix(arrays, len(sorted_indices)),
                sorted_indices,
                num_features,
            )

        # Spark cannot run a UDF on nested lambdas. The explode keeps lambdas in derived columns out of the UDF argument.
        # Build the array in a separate projection, because a generator over hundreds of columns does not get codegen.
        packed_col = F.expr(
            pack_array(self._value(self.names[index]) for index in sorted_indices)
        ).alias("_packed")
        packed_df = df.select(*passthrough_cols, packed_col).select(
            *passthrough_cols, F.expr("explode(array(_packed)) AS _values")
        )
        return packed_df.select(*passthrough_cols, self._marked(to_sparse("_values")))

    def _marked(self, vector: Column) -> Column:
        """Alias the vector as ``FEATURES`` and attach ML attribute metadata for its nominal features."""
        nominal = [
            {"idx": index, "num_vals": len(self.levels[name]) + 1}
            for index, name in enumerate(self.names)
            if 0 < len(self.levels.get(name, ())) < self.max_unordered
        ]
        attributes = {
            "num_attrs": len(self.names),
            "attrs": {"nominal": nominal} if nominal else {},
        }
        return vector.alias(FEATURES, metadata={"ml_attr": attributes})

    def _value(self, name: str) -> Sql:
        if name not in self.levels:
            return quote(name)
        map_entries = ", ".join(
            f"{code}, {level}" for level, code in enumerate(self.levels[name], 1)
        )
        return f"map({map_entries})[int({quote(name)})]" if map_entries else "NULL"


def get_predictor_names(features_df: DataFrame) -> list[str]:
    """Return all column names except the ids and the target."""
    return find_columns(
        features_df, exclude=[APPLICANT_ID, BUREAU_LOAN_ID, LOAN_ID, TARGET]
    )


def get_max_cardinality(vectors_df: DataFrame) -> int:
    """Return the highest cardinality among the nominal features in the ``FEATURES`` column."""
    nominal = (
        vectors_df.schema[FEATURES].metadata["ml_attr"]["attrs"].get("nominal", [])
    )
    return max((attribute["num_vals"] for attribute in nominal), default=0)


def _to_sparse_vectors(
    matrix: np.ndarray, feature_indices: np.ndarray, num_features: int
) -> pa.Array:
    """Build sparse vectors with the ``_FINITE`` encoding, omitting nulls. Columns map to ``feature_indices``."""
    is_present = ~np.isnan(matrix)
    values = np.clip(matrix[is_present], -_FAR, _FAR)
    values[values == 0] = _ZERO
    offsets = pa.array(np.r_[0, is_present.sum(axis=1).cumsum()], pa.int32())
    field_arrays = {
        "type": pa.array(np.zeros(len(matrix), np.int8)),
        "size": pa.array(np.full(len(matrix), num_features, np.int32)),
        "indices": pa.ListArray.from_arrays(
            offsets, np.broadcast_to(feature_indices, matrix.shape)[is_present]
        ),
        "values": pa.ListArray.from_arrays(offsets, values),
    }
    fields = list(to_arrow_type(VectorUDT()))
    return pa.StructArray.from_arrays(
        [field_arrays[field.name].cast(field.type) for field in fields], fields=fields
    )
