"""Shared test helpers for sample data, DuckDB queries and table assertions."""

import math
import os
import re
import time
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any, NoReturn

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from creditloom.operators.columns import select_columns
from creditloom.sources.schemas import SCHEMAS


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*arguments: Any, **options: Any) -> NoReturn:
    """Raise :class:`SimulatedCrash`. Patch this over a step that should fail or must not be reached."""
    raise SimulatedCrash


def get_sample_data_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Set Spark session configs and unset them on exit. Previous values are not restored."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def make_input_table(table_name: str, rows: Sequence[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow input table from dictionaries; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Return the result of :func:`make_input_table` as a Spark DataFrame."""
    return spark.createDataFrame(make_input_table(table_name, rows))


def write_inputs(folder: Path, **tables: Sequence[Mapping[str, Any]]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_input_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a table's rows as tuples, sorted with nulls last."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, ignoring order. Floats are compared with a tolerance; NaN never matches."""
    column_names = actual.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(map(tuple, expected))
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(column_names, actual_row, expected_row, strict=True)
            if not _values_match(a, b)
        }
        assert (
            not mismatches
        ), f"row {actual_row[:2]} has (found, expected) {mismatches}"


def assert_values(df: DataFrame, **expected: Any) -> None:
    """Assert that a single-row DataFrame has the expected values in the given columns."""
    assert_rows_equal(select_columns(df, expected), [expected.values()])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same column names, types and rows."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert_rows_equal(actual, collect_sorted_rows(expected))


def pairwise_auc(labelled_scores: Iterable[tuple[int, float | None]]) -> float | None:
    """Compute AUC by brute force over all positive-negative pairs, ignoring null scores."""
    non_null_scores = [
        (label, score) for label, score in labelled_scores if score is not None
    ]
    positives, negatives = (
        np.array([score for label, score in non_null_scores if label == target_label])
        for target_label in (1, 0)
    )
    concordance = (
        np.greater.outer(positives, negatives)
        + np.equal.outer(positives, negatives) / 2
    )
    return float(concordance.mean()) if concordance.size else None


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def counting_scans(spark: SparkSession) -> Iterator[Counter[str]]:
    """Count Parquet and CSV scans by file name for all queries in the block. The counter is populated on exit."""
    scan_counts: Counter[str] = Counter()
    start_time_ms = time.time() * 1000
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield scan_counts
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    for execution in map(executions.apply, range(executions.size())):
        if execution.submissionTime() >= start_time_ms:
            # Parse scans from the initial plan, because the final plan omits scans that returned no rows.
            plan = execution.physicalPlanDescription()
            scan_ids = re.findall(
                r"Scan (?:parquet|csv) +\((\d+)\)", plan.split("== Initial Plan ==")[-1]
            )
            file_by_scan_id = dict(
                re.findall(
                    r"^\((\d+)\) Scan .*\n(?:.+\n)*?Location: .*/([^/\]]+)\]",
                    plan,
                    re.MULTILINE,
                )
            )
            scan_counts.update(map(file_by_scan_id.get, scan_ids))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
