"""Tests that wide-table steps use small partitions and batches, then restore the session config."""

import re

import pytest

from creditloom.jobs import matrix, workspace
from creditloom.model.predictors import Predictors
from creditloom.model.settings import QUICK
from creditloom.model.training_set import TrainingSet
from creditloom.plans.matrix import FeatureTable
from creditloom.session import WIDE_TABLE_SETTINGS, tuned
from creditloom.storage import materialize
from tests.support import configured, get_final_plan

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


def test_tuning_preserves_explicit_settings_and_restores_config_on_error(spark):
    with configured(spark, {MAX_PARTITION_BYTES_KEY: "1g"}):
        with pytest.raises(InterruptedError), tuned(spark, WIDE_TABLE_SETTINGS):
            with tuned(spark, WIDE_TABLE_SETTINGS):
                assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"
            assert spark.conf.get(READER_BATCH_SIZE_KEY) == "128"
            raise InterruptedError
        assert (
            spark.conf.get(MAX_PARTITION_BYTES_KEY),
            spark.conf.get(READER_BATCH_SIZE_KEY, None),
        ) == ("1g", None)


def test_training_vectors_are_built_in_small_batches(spark):
    oversized_batch_count = spark.sparkContext.accumulator(0)

    def count_oversized_batches(batches):
        for batch in batches:
            oversized_batch_count.add(int(batch.num_rows > 1024))
            yield batch

    df = spark.range(3000, numPartitions=1).selectExpr(
        "id AS sk_id_curr", "int(id % 2) AS target", "id / 7 AS x"
    )
    training_set = TrainingSet.of(
        df.mapInArrow(count_oversized_batches, df.schema), [], QUICK
    )
    oversized_batch_count.value = 0
    with training_set.cached_labelled() as labelled_df:
        assert labelled_df.count() == 3000
    assert oversized_batch_count.value == 0


def test_downcast_matrix_is_written_with_small_partitions_and_batches(
    spark, tmp_path, monkeypatch
):
    captured_settings = []
    monkeypatch.setattr(
        workspace.Workspace, "matrix", FeatureTable(spark.range(5), None)
    )
    monkeypatch.setattr(
        matrix,
        "write_table",
        lambda *_: captured_settings.extend(
            map(spark.conf.get, (MAX_PARTITION_BYTES_KEY, READER_BATCH_SIZE_KEY))
        ),
    )
    ranges_df = matrix.narrow_feature_matrix(spark, str(tmp_path), str(tmp_path))
    assert (captured_settings, ranges_df.collect()) == (
        ["32m", "128"],
        [("id", 0, 4, "tinyint")],
    )


def test_wide_vector_assembly_uses_whole_stage_codegen(spark):
    feature_names = [f"x{index}" for index in range(150)]
    feature_exprs = (
        f"nullif(id + {index}, 7) AS {name}" for index, name in enumerate(feature_names)
    )
    wide_df = materialize(spark.range(1, 4).selectExpr("id", *feature_exprs), "wide")
    vectors_df = Predictors(feature_names, {}).vectors(wide_df, ["id"], range(150))
    assert re.search(r"\*\(\d+\) Generate", get_final_plan(vectors_df))
    expected = {
        key: [0 if value == 7 else value for value in range(key, key + 150)]
        for key in (1, 2, 3)
    }
    assert {
        key: vector.toArray().tolist() for key, vector in vectors_df.collect()
    } == expected
