"""End-to-end tests for the model jobs. They share one output folder to reuse its feature matrix and trained models."""

import csv
from collections import defaultdict
from dataclasses import replace
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from creditloom.jobs import modelling, trial, workspace
from creditloom.jobs.definitions import load_query
from creditloom.jobs.matrix import (
    feature_matrix,
    narrow_feature_matrix,
    open_schema_matrix,
)
from creditloom.model.boosting import Booster
from creditloom.model.settings import QUICK
from creditloom.plans.matrix import load_matrix
from creditloom.sources.csv_files import read_csv
from tests.support import (
    assert_tables_equal,
    pairwise_auc,
    run_sql,
    get_sample_data_dir,
    stop,
)

FAST_SETTINGS = replace(QUICK, max_rounds=2, patience=1, min_leaf_rows=5)


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("run"))
    trial.default_risk_run(spark, data_dir, path)
    return path


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("odd_run"))


@pytest.fixture(scope="module")
def predictions(spark, folder):
    return spark.read.parquet(f"{folder}/predictions.parquet")


@pytest.fixture(scope="module")
def people(data_dir):
    return {
        row["sk_id_curr"]: row
        for row in run_sql(load_query("applicants"), data_dir).to_pylist()
    }


@pytest.fixture
def nothing_is_rebuilt(folder, monkeypatch):
    monkeypatch.setattr(workspace, "build_matrix", stop)
    monkeypatch.setattr(Booster, "fit", stop)


def external_score_auc(applicants):
    with_score = [
        applicant for applicant in applicants if applicant["ext_source_2"] is not None
    ]
    return pairwise_auc(
        (applicant["target"], -applicant["ext_source_2"]) for applicant in with_score
    )


def read_csv_rows(folder, name):
    (part_file,) = Path(folder, f"{name}.csv").glob("part-*")
    return list(csv.reader(part_file.read_text().splitlines()))


def test_pipeline_scores_each_applicant_once_and_beats_external_score_baseline(
    predictions, people
):
    rows = predictions.collect()
    expected = sorted((key, applicant["target"]) for key, applicant in people.items())
    assert sorted((row.sk_id_curr, row.target) for row in rows) == expected
    assert all(
        0 <= row.prediction <= 1 and (row.fold is None) == (row.target is None)
        for row in rows
    )
    assert pairwise_auc(
        (row.target, row.prediction) for row in rows
    ) > external_score_auc(people.values())
    default_rate = np.mean([row.target for row in rows if row.target is not None])
    assert np.mean(
        [row.prediction for row in rows if row.target is None]
    ) == pytest.approx(default_rate, abs=0.03)


def test_mean_prediction_per_fold_approximates_default_rate(predictions):
    labelled_df = predictions.where("target IS NOT NULL")
    default_rate = labelled_df.selectExpr("avg(target)").first()[0]
    fold_means = [
        mean for _, mean in labelled_df.groupBy("fold").avg("prediction").collect()
    ]
    # Allow for sampling variance: each fold has only about a thousand applicants.
    assert fold_means == pytest.approx([default_rate] * 10, abs=0.015)
    assert np.mean(fold_means) == pytest.approx(default_rate, abs=0.002)


def test_auc_report_matches_predictions(
    spark, data_dir, folder, predictions, nothing_is_rebuilt
):
    rows = predictions.where("target IS NOT NULL").collect()
    report_df = trial.cross_validation_auc(spark, data_dir, folder)
    assert_tables_equal(report_df, spark.read.parquet(f"{folder}/auc_report.parquet"))
    assert report_df.count() == 11
    for fold, num_applicants, num_defaults, auc in report_df.collect():
        fold_rows = [
            (row.target, row.prediction) for row in rows if fold in (0, row.fold)
        ]
        assert (num_applicants, num_defaults) == (
            len(fold_rows),
            sum(target for target, _ in fold_rows),
        )
        assert auc == pytest.approx(pairwise_auc(fold_rows), abs=1e-9)
    best_auc_df = trial.early_stopping(spark, data_dir, folder).selectExpr(
        "fold", "best_auc AS auc"
    )
    assert_tables_equal(best_auc_df, report_df.where("fold > 0").select("fold", "auc"))


def test_submission_csv_matches_returned_scores(
    spark, data_dir, folder, nothing_is_rebuilt
):
    scores_df = trial.submission_scores(spark, data_dir, folder, suffix="_again")
    assert scores_df.where("size(fold_predictions) != 10").isEmpty()
    for suffix in ("_finalmodel", "_again"):
        submission_df = read_csv(
            spark, f"{folder}/submission{suffix}.csv", scores_df.schema[:2]
        )
        assert_tables_equal(submission_df, scores_df.drop("fold_predictions"))


def test_feature_importance_csv_ranks_all_features(
    spark, data_dir, folder, nothing_is_rebuilt
):
    ranked = (
        trial.feature_importance(spark, data_dir, folder).orderBy("gain_rank").collect()
    )
    header, *csv_rows = read_csv_rows(folder, "feature_importance_finalmodel")
    assert header == ["feature", "gain", "split"]
    assert [(name, float(gain), float(split)) for name, gain, split in csv_rows] == [
        row[:3] for row in ranked
    ]
    assert ranked == sorted(ranked, key=lambda row: (-row.gain, row.feature))
    assert {row.feature for row in ranked} == set(
        load_matrix(spark, folder).rows.columns
    ) - {"sk_id_curr", "target"}
    assert ranked[0].feature.startswith("ext_source")


def test_single_model_uses_ten_percent_holdout_and_reproduces_scores_after_reload(
    spark, data_dir, folder, people
):
    scores_df = trial.train_default_model(spark, data_dir, folder)
    role_counts = dict(scores_df.groupBy("role").count().collect())
    assert role_counts["valid"] == np.ceil(
        (role_counts["valid"] + role_counts["train"]) / 10
    )
    assert role_counts["score"] == sum(
        applicant["target"] is None for applicant in people.values()
    )
    validation_rows = scores_df.where("role = 'valid'").collect()
    baseline_auc = external_score_auc(people[row.sk_id_curr] for row in validation_rows)
    assert (
        pairwise_auc((row.target, row.prediction) for row in validation_rows)
        > baseline_auc - 0.05
    )
    rescored_df = modelling.score_applicants(spark, folder, f"{folder}/model")
    assert_tables_equal(rescored_df, scores_df.select("sk_id_curr", "prediction"))


def test_saved_model_scores_matrix_with_different_categories(
    spark, odd_data, odd_folder, tmp_path
):
    modelling.train_default_model(spark, odd_data, odd_folder, FAST_SETTINGS)
    applicants_df = feature_matrix(
        spark, get_sample_data_dir("sf0.001"), str(tmp_path)
    ).select("sk_id_curr")
    scores_df = modelling.score_applicants(spark, str(tmp_path), f"{odd_folder}/model")
    assert_tables_equal(
        scores_df.where("prediction BETWEEN 0 AND 1").select("sk_id_curr"),
        applicants_df,
    )


def test_later_export_is_scored_with_training_encoding(spark, data_dir, folder):
    rows = trial.score_later_export(spark, data_dir, folder).collect()
    applicants = {
        row["sk_id_curr"]: row
        for row in pq.read_table(f"{data_dir}/later_applications.parquet").to_pylist()
    }
    encoding = load_matrix(spark, folder).encoding
    codes = {
        (entry.column_name, entry.category): entry.code
        for entry in encoding.codes.collect()
    }
    known_channels = sorted(
        share.value
        for share in encoding.shares["prev_"]
        if share.column == "channel_type"
    )
    channels_by_applicant = defaultdict(list)
    for previous in pq.read_table(
        f"{data_dir}/later_previous_application.parquet"
    ).to_pylist():
        channels_by_applicant[previous["sk_id_curr"]].append(previous["channel_type"])
    for row in rows:
        applicant, channels = (
            applicants[row.sk_id_curr],
            channels_by_applicant[row.sk_id_curr],
        )
        assert row.category_codes == [
            codes.get((name, applicant[name]), -1) for name in encoding.categorical
        ]
        assert row.channel_shares == pytest.approx(
            [
                channels.count(value) / len(channels)
                for value in known_channels
                if channels
            ]
        )
    assert (
        pairwise_auc((row.target, row.prediction) for row in rows)
        > external_score_auc(applicants.values()) - 0.05
    )


def test_open_schema_importance_ranks_undeclared_columns_without_rebuilding_matrix(
    spark, data_dir, tmp_path, monkeypatch
):
    open_schema_matrix(spark, data_dir, str(tmp_path))
    monkeypatch.setattr(workspace, "build_matrix", stop)
    ranked = trial.open_schema_importance(spark, data_dir, str(tmp_path)).collect()
    undeclared_splits = {row.feature: row.split for row in ranked if row.undeclared}
    assert len(ranked) == len(load_matrix(spark, str(tmp_path)).rows.columns) - 2
    assert undeclared_splits["partner_score"] > 0 and not list(tmp_path.glob("*.csv"))
    share_columns = [
        name
        for name in undeclared_splits
        if name.startswith(("pos_paid_by_", "pos_reminder_kind_"))
    ]
    assert share_columns and len(undeclared_splits) == len(share_columns) + 8


def test_top_risk_band_has_highest_default_rate(
    spark, data_dir, folder, predictions, nothing_is_rebuilt
):
    bands = trial.score_bands(spark, data_dir, folder).orderBy("band").collect()
    assert (
        sum(band.applicants for band in bands)
        == predictions.where("target IS NOT NULL").count()
    )
    assert (
        bands[0].default_rate
        == max(band.default_rate for band in bands)
        > 3 * bands[-1].default_rate
    )
    assert (bands[-1].defaults_caught, bands[-1].others_refused) == (1, 1)


def test_narrowed_matrix_loses_only_float_precision(spark, odd_data, odd_folder):
    report = narrow_feature_matrix(spark, odd_data, odd_folder).collect()
    narrowed_df = spark.read.parquet(f"{odd_folder}/narrow_feature_matrix.parquet")
    assert dict(narrowed_df.dtypes) == {
        row.column_name: row.narrow_type for row in report
    }
    assert {"tinyint", "float"} <= {row.narrow_type for row in report}
    actual, original = (
        df.toArrow().sort_by("sk_id_curr")
        for df in (narrowed_df, load_matrix(spark, odd_folder).rows)
    )
    for name, data_type in narrowed_df.dtypes:
        expected = (
            original[name].cast("float32") if data_type == "float" else original[name]
        )
        assert actual[name].to_pylist() == expected.to_pylist()


def test_oof_csv_matches_matrix_joined_with_predictions(spark, odd_data, odd_folder):
    oof_df = modelling.oof_predictions(spark, odd_data, odd_folder, FAST_SETTINGS)
    scores_df = oof_df.selectExpr("sk_id_curr", "prediction AS predictions")
    expected_df = (
        load_matrix(spark, odd_folder)
        .rows.where("target IS NOT NULL")
        .join(scores_df, "sk_id_curr", "left")
    )
    assert_tables_equal(
        read_csv(spark, f"{odd_folder}/oof_finalmodel.csv", expected_df.schema),
        expected_df,
    )


def test_stratified_cross_validation_uses_stratified_folds(spark, odd_data, odd_folder):
    predictions_df = modelling.stratified_cross_validation(
        spark, odd_data, odd_folder, FAST_SETTINGS
    )
    assert_tables_equal(
        predictions_df.drop("prediction"),
        modelling.stratified_kfold_assign(spark, odd_data),
    )
    assert predictions_df.where("(prediction BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()


def test_training_auc_increases_with_boosting_rounds(spark, odd_data, odd_folder):
    curve = modelling.learning_curve(
        spark, odd_data, odd_folder, FAST_SETTINGS
    ).collect()
    first_aucs, last_aucs = (
        [row.train_auc for row in curve if row.boost_round == round_num]
        for round_num in (1, 2)
    )
    assert len(first_aucs) == len(last_aucs) == 10
    assert np.mean(first_aucs) < np.mean(last_aucs)


def test_feature_elimination_writes_selected_features(spark, odd_data, odd_folder):
    (selected,) = (
        modelling.feature_elimination(
            spark, odd_data, odd_folder, FAST_SETTINGS, folds=2
        )
        .where("selected")
        .collect()
    )
    reduced_df = spark.read.parquet(f"{odd_folder}/reduced_matrix.parquet")
    assert reduced_df.columns == ["sk_id_curr", "target", *selected.features]


def test_parameter_search_covers_full_grid_and_reuses_results_on_rerun(
    spark, odd_data, odd_folder, monkeypatch
):
    def run_search():
        return sorted(
            trial.parameter_search(
                spark, odd_data, odd_folder, settings=FAST_SETTINGS, folds=2
            ).collect()
        )

    ranking = run_search()
    monkeypatch.setattr(Booster, "fit", stop)
    assert run_search() == ranking
    evaluated_params = [
        (row.depth, row.min_leaf_share, row.feature_fraction) for row in ranking
    ]
    assert sorted(evaluated_params) == list(product((1, 2), (0.02, 0.1), (0.25, 0.5)))
    assert [row.auc for row in ranking] == sorted(
        (row.auc for row in ranking), reverse=True
    )


def test_permutation_importance_covers_all_features_and_ranks_external_score_first(
    spark, data_dir
):
    report = (
        trial.permutation_importance(spark, data_dir)
        .orderBy("importance", ascending=False)
        .collect()
    )
    assert len(report) == 96
    assert report[0].feature.startswith("ext_source") and report[0].base_auc > 0.62
    assert all(row.importance == 0 for row in report if row.splits == 0)
