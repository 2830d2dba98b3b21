"""Tests for CSV I/O, raw line validation, keyed tables and shared storage. The malformed inputs are synthetic."""

from math import inf
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from creditloom import storage
from creditloom.jobs.loading import bureau_csv_load, debug_extract, import_csv_inputs
from creditloom.session import create_local_dataframe
from creditloom.sources import csv_files
from creditloom.sources.csv_files import find_csv, read_csv, write_csv
from creditloom.sources.deliveries import infer_field_types, validate_lines
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.tables import read_inputs, read_table
from tests.support import assert_rows_equal, assert_tables_equal, make_input_df

SCHEMA = StructType().add("id", "long").add("name", "string").add("amount", "double")


def write_csv_file(folder, text):
    path = folder / "Loans.CSV"
    path.write_text(text, encoding="utf-8")
    return str(path)


def make_bureau_csv_lines_df(spark, *lines):
    numbered_lines = enumerate(["HEADER", *lines], 1)
    rows = [
        {"line_id": line_no, "file_name": "f", "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]
    return make_input_df(spark, "bureau_csv_lines", rows)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (2**63 - 1, ' a, "b" ', 0.1 + 0.2),
        (2, "café\\", inf),
        (3, "two\nlines", -inf),
        (4, None, None),
    ]
    path = write_csv(
        create_local_dataframe(spark, rows, SCHEMA), str(tmp_path), "loans"
    )
    assert sorted(map(tuple, read_csv(spark, path, SCHEMA).collect())) == sorted(rows)


def test_csv_column_names_are_matched_case_insensitively(spark, tmp_path):
    write_csv_file(tmp_path, 'AMOUNT,Extra,NAME,ID\n1.5,7,"",12.0\n')
    path = find_csv(spark, str(tmp_path), "loans")
    assert_rows_equal(read_csv(spark, path, SCHEMA), [(12, None, 1.5)])
    assert_rows_equal(
        read_csv(spark, path, SCHEMA, keep_extra=True), [(12, None, 1.5, 7)]
    )


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    df = read_csv(spark, write_csv_file(tmp_path, "A,B,C\n1,1,1\n2,2.5,x\n"))
    assert df.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]


def test_missing_file_missing_column_or_invalid_value_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="loans.csv"):
        find_csv(spark, str(tmp_path), "loans")
    with pytest.raises(ValueError, match="lacks the columns amount"):
        read_csv(spark, write_csv_file(tmp_path, "id,name\n1,a\n"), SCHEMA)
    with pytest.raises(SparkRuntimeException, match="id is not a valid bigint: 1.5"):
        read_csv(
            spark, write_csv_file(tmp_path, "id,name,amount\n1.5,a,1\n"), SCHEMA
        ).collect()


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        *(("int", value) for value in ("12f", "7d", "0x1p3", "2147483648", "nan")),
        *(("double", value) for value in ("100d", "5F", "0x1p3", "1e999", " ")),
    ],
)
def test_read_csv_rejects_malformed_or_out_of_range_numbers(
    spark, tmp_path, kind, value
):
    with pytest.raises(
        SparkRuntimeException, match=f"x is not a valid {kind}: {value}"
    ):
        read_csv(
            spark,
            write_csv_file(tmp_path, f"x,y\n{value},1\n"),
            StructType.fromDDL(f"x {kind}"),
        ).collect()


def test_read_csv_parses_common_numeric_formats(spark, tmp_path):
    path = write_csv_file(
        tmp_path, "n,x\n12.0,1E-3\n-7.,.5\n+3,inf\n,-Infinity\n0,nan\n"
    )
    expected = [(12, 0.001), (-7, 0.5), (3, inf), (None, -inf), (0, None)]
    assert_rows_equal(
        read_csv(spark, path, StructType.fromDDL("n int, x double")), expected
    )


def test_read_table_falls_back_to_csv_when_parquet_is_missing(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="neither bureau_balance.parquet nor bureau_balance.csv"
    ):
        read_table(spark, str(tmp_path), "bureau_balance")
    (tmp_path / "BUREAU_balance.csv").write_text(
        "STATUS,SK_ID_BUREAU,MONTHS_BALANCE\n0,7,-1\n"
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), "bureau_balance"), [(7, -1, "0")]
    )
    storage.write_table(
        make_input_df(spark, "bureau_balance", [{"sk_id_bureau": 8}]),
        str(tmp_path),
        "bureau_balance",
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), "bureau_balance"), [(8, None, None)]
    )


def test_csv_import_matches_exported_inputs_and_is_idempotent(
    spark, odd_data, tmp_path
):
    export_dir = str(tmp_path / "export")
    typed_dir = str(tmp_path / "typed")
    inputs = read_inputs(spark, odd_data)
    for name, df in inputs.items():
        write_csv(df, export_dir, name)
    first_result = import_csv_inputs(spark, export_dir, typed_dir).toArrow()
    assert_tables_equal(import_csv_inputs(spark, export_dir, typed_dir), first_result)
    for name, imported_df in read_inputs(spark, typed_dir).items():
        assert_tables_equal(imported_df, inputs[name].replace("", None))


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ('1,"a, ""b""",-2.50', ("ok", 1, 'a, "b"', -2.5)),
        ('"1","",', ("ok", 1, None, None)),
        ("1, a ,3", ("ok", 1, " a ", 3)),
        ("1,a", ("bad_shape", None, None, None)),
        ('1,"a,3', ("bad_shape", None, None, None)),
        ('1,"a"b,3', ("bad_shape", None, None, None)),
        ("1,a, 3", ("bad_number", None, None, None)),
        ("1,a,1e3", ("bad_number", None, None, None)),
        ("1,a," + "9" * 400, ("bad_number", None, None, None)),
        (",a,x", ("bad_number", None, None, None)),
        (",a,3", ("missing_id", None, None, None)),
    ],
)
def test_validate_lines_reports_first_failed_check(spark, line, expected):
    assert_rows_equal(
        validate_lines(
            make_bureau_csv_lines_df(spark, line, ""), SCHEMA, ["id"]
        ).select("verdict", *SCHEMA.names),
        [expected],
    )


def test_single_value_widens_inferred_field_type(spark):
    lines_df = make_bureau_csv_lines_df(
        spark, "1,1,1,", "2,1234567890123456789,x,", "bad shape"
    )
    expected = [
        (1, "bigint", 0, 2, 0, 0),
        (2, "double", 0, 1, 1, 0),
        (3, "string", 0, 1, 0, 1),
        (4, "double", 2, 0, 0, 0),
    ]
    assert_rows_equal(infer_field_types(lines_df, 4), expected)


def test_each_line_is_loaded_or_quarantined_exactly_once_after_rerun(
    spark, odd_data, tmp_path
):
    bureau_csv_load(spark, odd_data, str(tmp_path))
    validated_df = bureau_csv_load(spark, odd_data, str(tmp_path))
    loaded_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/bureau_{name}.parquet")
        for name in ("reports", "quarantine")
    )
    assert quarantine_df.columns == [
        "line_id",
        "file_name",
        "line_no",
        "line_text",
        "verdict",
    ]
    assert (loaded_df.count(), quarantine_df.count()) == (6, 9)
    assert validated_df.select("line_id").distinct().count() == 15


def test_debug_extract_writes_subset_of_each_input_with_same_schema(
    spark, odd_data, tmp_path
):
    debug_extract(spark, odd_data, str(tmp_path), rows=25)
    for name, source_df in read_inputs(spark, odd_data).items():
        extract_df = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        assert extract_df.dtypes == source_df.dtypes
        assert extract_df.count() == 25
        assert extract_df.exceptAll(source_df).isEmpty()


def test_keyed_table_applies_inserts_updates_and_deletes_across_snapshots(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], max_changes=3)
    assert not table.exists()
    assert_rows_equal(table.read(), [])
    expected = {}
    for changes in [{1: 5, 2: 5}, {1: 0, 3: None}, {1: 7}, {2: 0, 9: 0}, {2: 1, 3: 2}]:
        table.upsert(
            create_local_dataframe(
                spark, [(key, "a", amount) for key, amount in changes.items()], SCHEMA
            ),
            "amount = 0",
        )
        expected |= changes
        assert_rows_equal(
            table.read(),
            [(key, "a", amount) for key, amount in expected.items() if amount != 0],
        )


def test_keyed_table_does_not_record_deletes_for_missing_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(create_local_dataframe(spark, [(1, "a", 5)], SCHEMA))
    table.upsert(
        create_local_dataframe(spark, [(1, "a", 0), (2, "b", 0), (3, "c", 5)], SCHEMA),
        "amount = 0",
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/*-change").select("id"), [(1,), (3,)]
    )


def test_keyed_table_ignores_uncommitted_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(create_local_dataframe(spark, [(1, "kept", 1)], SCHEMA))
    writer = create_local_dataframe(spark, [(1, "lost", 1)], SCHEMA).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(f"{tmp_path}/0000000002-snapshot")
    table.upsert(create_local_dataframe(spark, [(2, "new", 2)], SCHEMA))
    assert_rows_equal(table.read(), [(1, "kept", 1), (2, "new", 2)])


def test_read_json_treats_truncated_file_as_missing(spark, tmp_path):
    path = str(tmp_path / "manifest.json")
    assert storage.read_json(spark, path) is None
    Path(path).write_text('{"rounds": ')
    assert storage.read_json(spark, path) is None
    storage.write_json(spark, path, {"name": "café"})
    assert storage.read_json(spark, path) == {"name": "café"}


def test_materialize_writes_to_shared_dir(spark):
    files = storage.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        storage.get_shared_dir(spark).removeprefix("file:") in path for path in files
    )


def test_shared_dir_does_not_fall_back_to_local_path_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(cluster_session)


def test_wide_table_skips_dictionary_encoding_for_doubles_and_filters_correctly(
    spark, tmp_path
):
    column_exprs = (f"double(nullif(id % 7, {i % 9})) AS x{i}" for i in range(120))
    wide_df = spark.range(6000, numPartitions=1).selectExpr(
        "id", "string(id % 3) AS Kind", *column_exprs
    )
    stored_df = storage.write_table(wide_df, str(tmp_path), "wide")
    (part_file,) = (tmp_path / "wide.parquet").glob("*.parquet")
    string_column, double_column = map(
        pq.read_metadata(part_file).row_group(0).column, (1, 2)
    )
    assert string_column.has_dictionary_page and not double_column.has_dictionary_page
    for condition in (
        "x1 IS NULL",
        "x1 IS NOT NULL",
        "x8 = 3",
        "id > 5000",
        "Kind = '1'",
    ):
        assert_tables_equal(
            *(
                df.where(condition).select("id", "x1", "x119")
                for df in (stored_df, wide_df)
            )
        )


def test_plain_numbers_bypass_regex_validation(spark, tmp_path, monkeypatch):
    for pattern_name in ("_WHOLE", "_FINITE"):
        monkeypatch.setattr(csv_files, pattern_name, "(never)")
    path = write_csv_file(tmp_path, "n,x\n12,0.25\n-7,-3\n,\n")
    assert_rows_equal(
        read_csv(spark, path, StructType.fromDDL("n int, x double")),
        [(12, 0.25), (-7, -3), (None, None)],
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("int", "\t1"),
        ("int", "\x7f1"),
        ("int", "1-2"),
        ("double", "\t1"),
        ("double", "1\t"),
        ("float", "9" * 39),
    ],
)
def test_numeric_fast_path_rejects_invalid_values(spark, tmp_path, kind, value):
    with pytest.raises(SparkRuntimeException, match=f"x is not a valid {kind}"):
        read_csv(
            spark,
            write_csv_file(tmp_path, f"x,y\n{value},1\n"),
            StructType.fromDDL(f"x {kind}"),
        ).collect()
