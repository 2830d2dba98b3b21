"""Tests that compare each job expressible in SQL with its reference query, run in DuckDB."""

import pytest

from creditloom.cli import JOBS
from creditloom.jobs.definitions import load_query, has_query
from creditloom.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.support import assert_tables_equal, configured, run_sql, get_sample_data_dir

DEFINED_JOBS = [name for name in JOBS if has_query(name)]
JOBS_THAT_SPLIT_GROUPS = [
    "application_label_codes",
    "application_peer_stats",
    "bureau_credit_distribution",
    "card_balance_trends",
    "external_score_auc",
    "external_score_ranking",
    "installment_features",
    "installment_metrics",
    "late_payment_runs",
    "payment_distribution",
    "product_credit_benchmarks",
]


def assert_job_matches_definition(spark, job_name, data_dir):
    assert_tables_equal(
        JOBS[job_name](spark, data_dir), run_sql(load_query(job_name), data_dir)
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(spark, odd_data, name, data):
    assert_job_matches_definition(
        spark, name, odd_data if data == "odd" else get_sample_data_dir("sf0.01")
    )


@pytest.mark.parametrize("name", JOBS_THAT_SPLIT_GROUPS)
def test_splitting_skewed_groups_preserves_results(spark, odd_data, name):
    cluster_like_config = {
        MAX_GROUP_ROWS_SETTING: "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, cluster_like_config):
        assert_job_matches_definition(spark, name, odd_data)
