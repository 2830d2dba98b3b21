"""Tests that incremental loads produce the same tables when batches are reordered, replayed or interrupted."""

import re

import pytest

from creditloom.jobs.definitions import load_query
from creditloom.jobs.loading import merge_payment_batch, installment_features_refresh
from creditloom.plans.incremental import (
    RepaymentFeatureStore,
    upsert_bureau_reports,
    open_bureau_table,
)
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.tables import read_tables
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    assert_tables_equal,
    configured,
    get_final_plan,
    run_sql,
    get_sample_data_dir,
    stop,
    write_inputs,
)

SMALL_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "8k"}
SEMI_JOIN_AT_SCAN_PATTERN = (
    r"BroadcastHashJoin .* LeftSemi.*\n(?:(?!.*Exchange).*\n)*.*FileScan"
)


def test_bureau_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.01")
    loans_df, lines_df = read_tables(spark, data_dir, "bureau", "bureau_csv_lines")
    for batch_id in (2, 0, 1, 2):
        table = open_bureau_table(loans_df, str(tmp_path))
        upsert_bureau_reports(
            table, lines_df.where(f"pmod(hash(line_id), 3) = {batch_id}")
        )
    assert_tables_equal(
        table.read().drop("line_id"), run_sql(load_query("bureau_upsert"), data_dir)
    )


def test_refresh_retry_after_crash_does_not_double_count_payments(
    spark, odd_data, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "upsert", stop)
        installment_features_refresh(spark, odd_data, str(tmp_path))
    expected = run_sql(load_query("installment_features_refresh"), odd_data)
    for _ in range(2):
        assert_tables_equal(
            installment_features_refresh(spark, odd_data, str(tmp_path)), expected
        )


def test_refresh_writes_only_affected_applicants(spark, tmp_path):
    def load_batch(batch_id, *id_pairs):
        rows = [
            {"sk_id_curr": applicant, "sk_id_prev": loan, "amt_payment": 10}
            for applicant, loan in id_pairs
        ]
        data_dir = write_inputs(
            tmp_path / f"month_{batch_id}", installments_payments=rows
        )
        changed_df = merge_payment_batch(spark, data_dir, str(tmp_path), batch_id)
        return changed_df.select(
            "sk_id_curr", "ins_sk_id_prev_nunique", "ins_amt_payment_sum"
        )

    assert_rows_equal(load_batch(0, (1, 10), (2, 20)), [(1, 1, 10), (2, 1, 10)])
    assert_rows_equal(
        load_batch(1, (2, 20), (2, 21), (3, 30)), [(2, 2, 30), (3, 1, 10)]
    )
    totals_df = (
        RepaymentFeatureStore(spark, str(tmp_path))
        .read()
        .select("sk_id_curr", "ins_amt_payment_sum")
    )
    assert_rows_equal(totals_df, [(1, 10), (2, 30), (3, 10)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/features/*-change").select("sk_id_curr"),
        [(2,), (3,)],
    )


def test_compaction_preserves_features(spark, odd_data, tmp_path):
    (payments_df,) = read_tables(spark, odd_data, "installments_payments")
    full_load, incremental = (
        RepaymentFeatureStore(spark, str(tmp_path / name), max_part_tables=2)
        for name in "ab"
    )
    full_load.apply(payments_df, 0)
    for month in (0, 1, 2, 1, 3):
        incremental.apply(payments_df.where(f"pmod(hash(*), 4) = {month}"), month)
    assert (tmp_path / "b/loan_parts/compacted_2.parquet").exists()
    assert_tables_equal(
        *(
            store.read().drop("first_delivery", "last_delivery")
            for store in (incremental, full_load)
        )
    )


def test_small_batch_filters_applicants_before_shuffle(spark, tmp_path, monkeypatch):
    (payments_df,), plans = (
        read_tables(spark, get_sample_data_dir("sf0.01"), "installments_payments"),
        [],
    )
    store = RepaymentFeatureStore(spark, str(tmp_path))
    store.apply(payments_df, 0)
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda table, df: plans.append(get_final_plan(df))
    )
    with configured(spark, SMALL_BROADCAST_CONFIG):
        store.apply(payments_df.limit(3), 1)
    assert re.search(SEMI_JOIN_AT_SCAN_PATTERN, plans[0])


def test_small_delete_batch_does_not_shuffle_stored_table(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), spark.range(0).schema, ["id"])
    plans = []
    table.replace(spark.range(100_000))
    monkeypatch.setattr(
        KeyedTable, "_write", lambda table, df, kind: plans.append(get_final_plan(df))
    )
    with configured(spark, SMALL_BROADCAST_CONFIG):
        table.upsert(spark.range(-2, 2, numPartitions=1), delete_where="id % 2 = 0")
    assert re.search(SEMI_JOIN_AT_SCAN_PATTERN, plans[0])
