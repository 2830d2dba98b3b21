"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from creditloom.jobs import bureau as bureau_jobs
from creditloom.jobs import installments as installment_jobs
from creditloom.model.folds import Folds
from creditloom.operators import skew
from creditloom.operators.columns import summarize
from creditloom.operators.joins import broadcast_if_small, left_join_lookup, look_up
from creditloom.operators.ordered import ascending
from creditloom.operators.running import with_row_index
from creditloom.plans import application, bureau, cards, installments, pos, previous
from creditloom.sources.tables import read_inputs
from creditloom.storage import materialize
from tests.support import (
    assert_rows_equal,
    configured,
    get_final_plan,
    get_sample_data_dir,
)

CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
ROWS = 900_000


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    with configured(spark, CLUSTER_LIKE_CONFIG):
        yield


@pytest.fixture(scope="module")
def inputs(spark):
    return read_inputs(spark, get_sample_data_dir("sf0.001"))


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed payments DataFrame in which a third of the rows are duplicates of a single row."""
    payments_df = (
        spark.range(ROWS, numPartitions=8)
        .selectExpr("if(id % 3 = 0, 0, id) AS id")
        .selectExpr(
            "id DIV 100 AS sk_id_curr",
            "id DIV 20 AS sk_id_prev",
            "int(id % 20) AS num_instalment_number",
            "int(id % 997) AS days_instalment",
            "int(id % 991) AS days_entry_payment",
            "100D AS amt_instalment",
            "double(id % 101) AS amt_payment",
        )
    )
    return materialize(payments_df, "skewed")


def get_shuffle_keys(df):
    return re.findall(
        r"Exchange (?:hashpartitioning\(([^)]*)\)|SinglePartition)", get_final_plan(df)
    )


def largest_task_share(df):
    """Return the row count of the final stage's largest partition as a fraction of ROWS."""
    by_partition = df.withColumn("task", F.spark_partition_id()).groupBy("task")
    partition_stats_df = by_partition.agg(F.count(F.lit(1)), F.max(F.hash(*df.columns)))
    return max(row_count for _, row_count, _ in partition_stats_df.collect()) / ROWS


def test_scans_use_column_pruning_and_predicate_pushdown(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(
            bureau_jobs.bureau_debt_to_income(spark, get_sample_data_dir("sf0.001"))
        )
    assert (
        "ReadSchema: struct<sk_id_curr:bigint,code_gender:string,amt_income_total:double>"
        in plan
    )
    assert "LessThan(amt_income_total,2.0E7)" in plan


@pytest.mark.parametrize(
    ("block", "tables", "expected"),
    [
        (bureau.reported_loans, ["bureau", "bureau_balance"], 2),
        (bureau.features, ["bureau", "bureau_balance"], 2),
        (previous.statistics, ["previous_application", "installments_payments"], 3),
        (previous.category_shares, ["previous_application"], 2),
        (pos.features, ["pos_cash_balance"], 3),
        (installments.features, ["installments_payments"], 3),
        (cards.features, ["credit_card_balance"], 2),
    ],
)
def test_feature_block_limits_shuffles_and_avoids_expensive_operators(
    inputs, block, tables, expected
):
    features_df = block(*(inputs[name] for name in tables))
    assert len(get_shuffle_keys(features_df)) <= expected
    assert not re.search(
        "Python|Arrow|SinglePartition|Cartesian|NestedLoop|SortAggregate",
        get_final_plan(features_df),
    )


def test_application_features_and_fold_assignment_do_not_shuffle(inputs):
    features_df = application.features(
        application.applicants(inputs["application_train"])
    )
    assert get_shuffle_keys(Folds.of(features_df).assign(features_df)) == []


def test_last_k_payments_applies_group_limit_before_shuffle(spark):
    plan = get_final_plan(
        installment_jobs.last_k_payments(spark, get_sample_data_dir("sf0.001"))
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_only_oversized_groups_use_hot_key_plan(skewed):
    def tag_with_plan(plan_name):
        return lambda df: df.withColumn("plan", F.lit(plan_name))

    tagged_df = skew.transform_by_group_size(
        skewed, ["sk_id_prev"], tag_with_plan("ordinary"), tag_with_plan("hot")
    )
    assert tagged_df.count() == ROWS
    assert tagged_df.where("(plan = 'hot') != (sk_id_prev = 0)").isEmpty()


def test_hot_key_is_spread_across_partitions(skewed):
    assert largest_task_share(skewed.repartition("sk_id_prev")) > 1 / 3
    assert largest_task_share(installments.with_payment_metrics(skewed)) < 0.15
    assert (
        largest_task_share(
            with_row_index(
                skewed, ["sk_id_prev"], ascending("days_instalment"), "place"
            )
        )
        < 0.15
    )


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10_000_000, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(skewed, max_bytes, join):
    totals_df = broadcast_if_small(
        summarize(skewed, ["sk_id_prev"], {"total": "sum(amt_payment)"}), max_bytes
    )
    assert join in get_final_plan(
        left_join_lookup(skewed, totals_df, ["sk_id_prev"]).selectExpr("sum(total)")
    )


def test_large_lookup_is_filtered_by_broadcast_semi_join_before_shuffle(spark, skewed):
    loans_df = materialize(skewed.dropDuplicates(["sk_id_prev"]), "loans")
    joined_df = look_up(spark.range(-1, 3).toDF("sk_id_prev"), loans_df, ["sk_id_prev"])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert re.search(
            r"BroadcastHashJoin .* LeftSemi.*\n(?:(?!.*Exchange).*\n)*.*FileScan",
            get_final_plan(joined_df),
        )
    assert_rows_equal(
        joined_df.select("sk_id_prev", "amt_instalment"),
        [(-1, None), (0, 100), (1, 100), (2, 100)],
    )


def test_aqe_skew_join_applies_to_aggregated_lookup(spark, skewed):
    skew_join_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    weighted_df = skewed.withColumn("weight", F.rand(1))
    totals_df = summarize(skewed, ["sk_id_prev"], {"total": "sum(amt_payment)"})
    with configured(spark, skew_join_config):
        assert "skew=true" in get_final_plan(
            left_join_lookup(weighted_df, totals_df, ["sk_id_prev"]).selectExpr(
                "sum(total * weight)"
            )
        )


def test_installment_features_shuffle_by_applicant_before_partial_aggregation(inputs):
    plan = get_final_plan(installments.features(inputs["installments_payments"]))
    assert not re.search(
        r"Exchange hashpartitioning\(sk_id_curr.*\n.*HashAggregate.*partial_", plan
    )
