"""Tests for column profiling and type narrowing."""

from math import inf, isnan, nan

import pyarrow as pa
import pytest

from creditloom.operators import profile
from creditloom.operators.columns import summarize
from creditloom.operators.profile import profile_column_counts, narrow_types
from creditloom.session import create_local_dataframe
from tests.support import assert_rows_equal, configured


@pytest.mark.parametrize(
    ("declared", "values", "narrowest"),
    [
        ("bigint", [-127, 126], "tinyint"),
        ("bigint", [0, 127], "smallint"),
        ("int", [-32768, None], "int"),
        ("int", [0, 2**31 - 1], "bigint"),
        ("int", [None], "int"),
        ("double", [-0.5, 2049.0], "float"),
        ("double", [0.0, 1e39], "double"),
        ("double", [0.0, inf], "double"),
        ("double", [None], "double"),
        ("string", ["1"], "string"),
    ],
)
def test_narrow_types_selects_smallest_type_strictly_containing_range(
    spark, declared, values, narrowest
):
    rows = [(value,) for value in values]
    narrowed_df, _ = narrow_types(create_local_dataframe(spark, rows, f"x {declared}"))
    assert narrowed_df.dtypes == [("x", narrowest)]
    assert_rows_equal(narrowed_df, rows)


def test_column_counts_are_exact_for_large_ids_and_include_empty_tables(spark):
    tables = {
        "full": create_local_dataframe(
            spark,
            [(2**60, "a"), (2**60 + 1, "a "), (2**60, None)],
            "id bigint, name string",
        ),
        "empty": create_local_dataframe(spark, [], "x double"),
    }
    expected = [
        ("full", "id", "bigint", 3, 0, 2),
        ("full", "name", "string", 3, 1, 2),
        ("empty", "x", "double", 0, 0, 0),
    ]
    assert_rows_equal(profile_column_counts(tables), expected)


def test_column_ranges_are_exact_across_batches_and_use_four_aggregates_for_wide_tables(
    spark, monkeypatch
):
    columns = {
        "big": [2**62 + 1, None, -(2**62) - 1],
        "gaps": [None, 2.5, nan],
        "empty": pa.nulls(3, pa.int32()),
    }
    columns |= {f"x{i}": [i, -0.5, None] for i in range(40)}
    df = spark.createDataFrame(pa.table(columns)).coalesce(1)
    recorded_aggregates = []

    def spy_summarize(input_df, keys, aggregates):
        recorded_aggregates.extend(aggregates)
        return summarize(input_df, keys, aggregates)

    monkeypatch.setattr(profile, "summarize", spy_summarize)
    for batch_size in ("1", "3"):
        recorded_aggregates.clear()
        with configured(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            bigint_range, nan_range, null_range, *other_ranges = (
                profile.profile_column_ranges(df)
            )
        assert (bigint_range[1:], null_range[1:]) == (
            (-(2**62) - 1, 2**62 + 1, "bigint"),
            (None, None, "int"),
        )
        assert (nan_range.low, isnan(nan_range.high), nan_range.narrow_type) == (
            2.5,
            True,
            "double",
        )
        assert [column_range[1:] for column_range in other_ranges] == [
            (-0.5, i, "float") for i in range(40)
        ]
        assert len(recorded_aggregates) == 4
