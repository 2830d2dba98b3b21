"""Tests that streaming jobs match batch results regardless of arrival order, micro-batch size and restarts."""

import random
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from creditloom.jobs import streams
from creditloom.jobs.definitions import load_query, expand_query
from creditloom.model.saved_model import DefaultModel
from creditloom.model.settings import QUICK
from creditloom.sources.tables import read_table
from creditloom.streaming import features
from creditloom.streaming.scoring import score_applications
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_input_table,
    run_sql,
    get_sample_data_dir,
)


def write_input_batch(input_dir, batch):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        batch, input_dir / f"delivery_{len(list(input_dir.iterdir()))}.parquet"
    )


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a failure after the sink write but before Spark commits it."""
    last_commit = max(
        Path(output_dir).glob("*/checkpoint/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_restart(job, data_dir, table_name, tmp_path):
    """Run the job on a table's rows split randomly into three files, simulating a failure after the second."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
    for file_index in (0, 1):
        write_input_batch(input_dir, table.take(shuffled_indices[file_index::3]))
    job(str(input_dir), output_dir, files_per_batch=1)
    delete_last_commit(output_dir)
    write_input_batch(input_dir, table.take(shuffled_indices[2::3]))
    return job(str(input_dir), output_dir)


def test_streaming_payment_features_match_batch(spark, odd_data, tmp_path):
    job = partial(streams.follow_payment_features, spark)
    result_df = run_with_restart(job, odd_data, "installments_payments", tmp_path)
    assert_tables_equal(
        result_df,
        run_sql(load_query("installment_overall"), odd_data).select(result_df.columns),
    )


def test_streaming_shortfalls_match_batch(spark, odd_data, tmp_path):
    job = partial(streams.follow_instalment_shortfalls, spark)
    balances_df = features.compute_instalment_balances(
        read_table(spark, odd_data, "installments_payments")
    )
    result_df = run_with_restart(job, odd_data, "installments_payments", tmp_path)
    assert_tables_equal(result_df, balances_df.where("shortfall > 0.005"))


def test_streaming_latest_statements_match_batch(spark, odd_data, tmp_path):
    job = partial(streams.follow_card_statements, spark)
    result_df = run_with_restart(job, odd_data, "credit_card_balance", tmp_path)
    assert_tables_equal(result_df, run_sql(load_query("latest_statements"), odd_data))


def test_streaming_enriched_applications_match_batch(spark, odd_data, tmp_path):
    job = partial(streams.enrich_new_applications, spark, odd_data)
    result_df = run_with_restart(job, odd_data, "application_test", tmp_path)
    ratios_query = """
        SELECT * FROM $application_ratios JOIN $cross_table_ratios USING (sk_id_curr)
        WHERE sk_id_curr IN (SELECT sk_id_curr FROM application_test)
    """
    assert_tables_equal(
        result_df,
        run_sql(expand_query(ratios_query), odd_data).select(result_df.columns),
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_streaming_scores_match_saved_model_batch_scores(
    spark, odd_data, tmp_path, data
):
    data_dir = odd_data if data == "odd" else get_sample_data_dir("sf0.1")
    job = partial(streams.score_new_applications, spark, data_dir, settings=QUICK)
    result_df = run_with_restart(job, data_dir, "application_test", tmp_path)
    applications_df = read_table(spark, data_dir, "application_test")
    model = DefaultModel.load(spark, f"{tmp_path}/out/application_scores/model")
    assert_tables_equal(result_df, score_applications(applications_df, model))
    if data == "sample":
        pairs = (
            result_df.join(applications_df, "sk_id_curr")
            .select("prediction", "ext_source_2")
            .dropna()
            .collect()
        )
        assert np.corrcoef(*zip(*pairs))[0, 1] < -0.3


def test_shortfall_is_deleted_on_settlement_and_reinserted_on_reversal(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_shortfalls_job():
        shortfalls_df = streams.follow_instalment_shortfalls(
            spark, str(input_dir), str(tmp_path / "out")
        )
        return shortfalls_df.select("payments", "shortfall")

    assert_rows_equal(run_shortfalls_job(), [])
    instalment = {
        "sk_id_curr": 1,
        "sk_id_prev": 10,
        "num_instalment_number": 1,
        "amt_instalment": 100,
    }
    for amount, expected in [(60, [(1, 40)]), (40, []), (-25, [(3, 25)])]:
        write_input_batch(
            input_dir,
            make_input_table(
                "installments_payments", [{**instalment, "amt_payment": amount}]
            ),
        )
        assert_rows_equal(run_shortfalls_job(), expected)


def test_empty_input_dir_produces_no_enriched_applications(spark, odd_data, tmp_path):
    (tmp_path / "inbox").mkdir()
    assert_rows_equal(
        streams.enrich_new_applications(
            spark, odd_data, str(tmp_path / "inbox"), str(tmp_path / "out")
        ),
        [],
    )
