"""Tests for the stored feature matrix with all of its columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditloom.jobs.definitions import load_query
from creditloom.jobs.loading import bureau_upsert
from creditloom.jobs.matrix import (
    add_bureau_reports,
    add_export,
    feature_matrix,
    feature_matrix_refresh,
    open_schema_matrix,
)
from creditloom.jobs.workspace import Workspace
from creditloom.plans import application, installments, matrix_store, previous
from creditloom.plans.matrix import load_matrix
from creditloom.sources.csv_files import write_csv
from creditloom.sources.schemas import APPLICATION_TABLES, INPUT_SCHEMAS
from creditloom.sources.tables import LATER_EXPORT_PREFIX, Export, read_inputs
from creditloom.storage import write_table
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    assert_tables_equal,
    counting_scans,
    run_sql,
    get_sample_data_dir,
    stop,
    write_inputs,
)


def write_two_applicant_inputs(data_dir, labelled=1, unlabelled=2, **history_tables):
    train = [{"sk_id_curr": labelled, "amt_income_total": 100.0, "target": 1}]
    test = [{"sk_id_curr": unlabelled, "amt_income_total": 100.0}]
    return write_inputs(
        data_dir, application_train=train, application_test=test, **history_tables
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_stored_columns_match_reference_sql(spark, odd_data, tmp_path, data):
    data_dir = odd_data if data == "odd" else get_sample_data_dir("sf0.001")
    feature_matrix(spark, data_dir, str(tmp_path))
    matrix = load_matrix(spark, str(tmp_path))
    stored = matrix.rows.toArrow()
    expected = run_sql(load_query("all_features"), data_dir)
    assert expected.num_columns == 584
    assert_tables_equal(stored.select(expected.column_names), expected)

    rates = run_sql(load_query("previous_category_rates"), data_dir).to_pylist()
    shares = {
        (rate["sk_id_curr"], rate["column_name"], rate["category"]): rate["share"]
        for rate in rates
    }
    indicators = matrix.encoding.shares[previous.PREFIX]
    assert {key[1:] for key in shares} <= {indicator[1:] for indicator in indicators}
    for row in stored.to_pylist():
        fallback = None if row["prev_sk_id_prev_nunique"] is None else 0
        for name, column, value in indicators:
            assert row[f"prev_{name}_mean"] == pytest.approx(
                shares.get((row["sk_id_curr"], column, value), fallback)
            )
    assert "pos_name_contract_status_canceled_mean" not in stored.column_names


def test_detects_extra_columns_by_name_and_type_and_allows_empty_history_tables(
    spark, tmp_path
):
    balance_row = {"sk_id_curr": 1, "sk_id_prev": 1, "months_balance": -1}
    data_dir = write_two_applicant_inputs(
        tmp_path / "in", pos_cash_balance=[balance_row] * 4
    )
    extra_columns = {
        "application_train": {
            "branch": ["north"],
            "Old_FLAG_DOC": [True],
            "moved": [365243],
            "notes": [[1]],
        },
        "application_test": {
            "branch": ["south"],
            "Old_FLAG_DOC": [False],
            "moved": [-5],
        },
        "pos_cash_balance": {
            "paid_by": ["XNA", "card", "card", None],
            "reminders": [1, 2, 3, 4],
        },
    }
    for name, columns in extra_columns.items():
        stored = pq.read_table(f"{data_dir}/{name}.parquet")
        pq.write_table(
            pa.table(dict(zip(stored.column_names, stored.columns)) | columns),
            f"{data_dir}/{name}.parquet",
        )

    matrix_df = open_schema_matrix(spark, data_dir, prefix="")
    names = [
        "branch",
        "Old_FLAG_DOC",
        "moved",
        "document_count",
        "extra_pos_shares",
        "ins_dpd_mean",
    ]
    assert_rows_equal(
        matrix_df.select(names),
        [(0, 1, 365243, 1, [0.25, 0.5], None), (1, 0, -5, 0, [], None)],
    )


def test_csv_inputs_match_parquet_matrix_and_are_parsed_once(spark, odd_data, tmp_path):
    for name, df in read_inputs(spark, odd_data).items():
        write_csv(df, str(tmp_path / "csv"), name)
        # CSV does not distinguish empty strings from nulls.
        write_table(df.replace("", None), str(tmp_path / "parquet"), name)
    with counting_scans(spark) as scans:
        matrices = [
            Workspace.open(spark, str(tmp_path / fmt), None).matrix.rows
            for fmt in ("csv", "parquet")
        ]
    assert_tables_equal(*matrices)
    assert [scans[f"{name}.csv"] for name in INPUT_SCHEMAS] == [1] * 8


def test_build_reuses_stages_and_restart_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    data_dir = get_sample_data_dir("sf0.001")
    with counting_scans(spark) as scans:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(installments, "features", stop)
            feature_matrix(spark, data_dir, str(tmp_path))
        feature_matrix(spark, data_dir, str(tmp_path))
    # The extra scans read only a few columns: IDs (to detect skewed keys), categories and the latest payments.
    extra_scans = {
        "previous_application": 2,
        "installments_payments": 2,
        "pos_cash_balance": 1,
    }
    assert {
        name: scans[f"{name}.parquet"] - 1 for name in INPUT_SCHEMAS
    } == dict.fromkeys(INPUT_SCHEMAS, 0) | extra_scans


def test_incremental_refresh_matches_full_rebuild_regardless_of_batch_order(
    spark, tmp_path, monkeypatch
):
    data_dir = get_sample_data_dir("sf0.01")
    merged_dir = str(tmp_path / "merged")
    later_export = Export(spark, data_dir, LATER_EXPORT_PREFIX, extra_columns=False)
    initial_tables = read_inputs(spark, data_dir) | {
        "bureau": bureau_upsert(spark, data_dir).drop("origin")
    }
    for name, df in initial_tables.items():
        write_table(df.unionByName(later_export.read(name)), merged_dir, name)
    expected = Workspace.open(spark, merged_dir, None).matrix.rows.toArrow()

    store_dir = str(tmp_path / "store")
    add_export(spark, data_dir, store_dir, "first")
    with counting_scans(spark) as scans:
        add_bureau_reports(spark, data_dir, store_dir, "bureau")
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(matrix_store, "build_matrix", stop)
            add_export(spark, data_dir, store_dir, "later", LATER_EXPORT_PREFIX)
        later_ids_df = (
            feature_matrix_refresh(spark, data_dir, store_dir)
            .where("origin = 'later'")
            .select("sk_id_curr")
        )
    assert_tables_equal(load_matrix(spark, store_dir).rows, expected)
    assert_tables_equal(
        later_ids_df,
        application.applicants(*map(later_export.read, APPLICATION_TABLES)).select(
            "sk_id_curr"
        ),
    )
    assert not any(scans[f"{name}.parquet"] for name in INPUT_SCHEMAS)
    with pytest.raises(ValueError, match="has 2 exports"):
        add_export(spark, data_dir, store_dir, "the same again", LATER_EXPORT_PREFIX)


def test_duplicate_applicant_id_fails_build(spark, tmp_path):
    data_dir = write_two_applicant_inputs(tmp_path / "in", labelled=1, unlabelled=1)
    with pytest.raises(ValueError, match="applicant 1 has 2 applications"):
        feature_matrix(spark, data_dir, str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError, match="no finished feature matrix"):
        load_matrix(spark, str(tmp_path / "out"))


def test_share_columns_are_mapped_by_category_value_not_column_name(spark, tmp_path):
    def build(name, channels):
        previous_rows = [
            {"sk_id_curr": 1, "sk_id_prev": key, "channel_type": value}
            for key, value in enumerate(channels)
        ]
        data_dir = write_two_applicant_inputs(
            tmp_path / name, previous_application=previous_rows
        )
        feature_matrix(spark, data_dir, data_dir)
        return load_matrix(spark, data_dir)

    old = build("old", ["Shop", "shop", "Web"])
    new = build("new", ["shop", "shop", "shop", "Phone"])
    share_columns = [
        f"prev_channel_type_{name}_mean" for name in ("shop", "shop_2", "web")
    ]
    assert_rows_equal(new.rows.select(share_columns[0]), [(0.75,), (None,)])
    assert_rows_equal(
        old.encoding.translate(new.rows, new.encoding).select(share_columns),
        [(0, 0.75, 0), (None, None, None)],
    )
