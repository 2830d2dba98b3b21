"""Tests for training, early stopping, scoring and feature selection on a small synthetic dataset with a known signal."""

from collections import Counter
from dataclasses import replace
from math import inf

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.wrapper import JavaEstimator, JavaTransformer

from creditloom.model import boosting
from creditloom.model.boosting import Booster, best_round
from creditloom.model.cross_validation import cross_validate
from creditloom.model.predictors import Predictors
from creditloom.model.saved_model import DefaultModel
from creditloom.model.settings import FULL, TreeSettings
from creditloom.model.training_set import TrainingSet
from creditloom.operators.columns import derive_columns
from creditloom.operators.encode import apply_label_codes, fit_label_codes
from creditloom.plans.encoding import Encoding
from creditloom.session import create_local_dataframe
from creditloom.storage import materialize
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    get_final_plan,
    pairwise_auc,
    stop,
)

SETTINGS = TreeSettings(
    max_rounds=6,
    learning_rate=0.3,
    max_depth=2,
    patience=2,
    feature_fraction=1.0,
    max_bins=16,
)
SCHEMA = "sk_id_curr bigint, target int, signal double, gap double, kind string, noise double, constant int"


@pytest.fixture(scope="module")
def applicants(spark):
    """Generate applicants whose default risk increases with ``signal``, a null ``gap`` and a ``kind`` of b or d."""
    rng, rows = np.random.default_rng(5), []
    for key in range(1200):
        signal = rng.normal()
        gap_is_null = rng.random() < 0.3
        kind = "abcde"[key % 5]
        target = int(
            2 * signal + 2 * gap_is_null + 2 * (kind in "bd") + rng.normal() > 2
        )
        signal_or_inf = signal * inf if abs(signal) > 2 else signal
        rows.append(
            (
                key,
                target if key < 1000 else None,
                signal_or_inf,
                None if gap_is_null else 0.0,
                kind,
                rng.normal(),
                7,
            )
        )
    return materialize(
        create_local_dataframe(spark, rows, SCHEMA).coalesce(1), "applicants"
    )


@pytest.fixture(scope="module")
def codes(applicants):
    return materialize(fit_label_codes(applicants, ["kind"], "sk_id_curr"), "codes")


@pytest.fixture(scope="module")
def data(applicants, codes):
    return TrainingSet.of(
        apply_label_codes(applicants, codes, ["kind"]), ["kind"], SETTINGS, folds=3
    )


@pytest.fixture(scope="module")
def result(data, tmp_path_factory):
    return cross_validate(data, SETTINGS, str(tmp_path_factory.mktemp("models")))


def compute_model_auc(model, df):
    return pairwise_auc(
        model.with_probability(df, "risk").select("target", "risk").collect()
    )


@pytest.mark.parametrize(
    ("curve", "patience", "best"),
    [
        ([0.6, 0.7, 0.69, 0.68, 0.9], 2, 2),
        ([0.6, 0.7, 0.69, 0.9], 2, 4),
        ([0.7, 0.7, 0.7], 5, 1),
        ([0.5], 1, 1),
    ],
)
def test_best_round_respects_patience(curve, patience, best):
    assert best_round(curve, patience) == best


def test_settings_are_validated_and_max_leaves_limits_depth_only_when_set():
    assert (FULL.depth, replace(FULL, max_leaves=54).depth) == (10, 5)
    for invalid_kwargs in ({"patience": 0}, {"learning_rate": 1.5}, {"max_leaves": 1}):
        with pytest.raises(ValueError, match=next(iter(invalid_kwargs))):
            TreeSettings(**invalid_kwargs)


def test_predictor_values_are_finite_preserve_order_and_distinguish_null_from_zero(
    spark,
):
    df = create_local_dataframe(
        spark, [(x,) for x in (-inf, -1.0, None, 0.0, 1e-9, inf)], "x double"
    )
    values = [
        row[0][0] for row in df.selectExpr(Predictors(["x"], {}).values()).collect()
    ]
    assert values == sorted(set(values)) and np.isfinite(values).all()


def test_learns_signal_in_rare_category(spark, tmp_path):
    kinds = [kind for kind in range(60) for _ in range(60 - kind)]
    rows = [(key, int(kind == 39), kind) for key, kind in enumerate(kinds)]
    settings = replace(SETTINGS, max_rounds=1, max_depth=1, min_leaf_rows=5)
    data = TrainingSet.of(
        create_local_dataframe(spark, rows, "sk_id_curr bigint, target int, kind int"),
        ["kind"],
        settings,
    )
    assert data.predictors.levels == {"kind": list(range(60))}
    assert (
        compute_model_auc(
            Booster.fit(data.vectors, None, settings, str(tmp_path)), data.vectors
        )
        == 1
    )


def test_fits_categorical_feature_with_unique_value_per_row(spark, tmp_path):
    df = spark.range(40).selectExpr(
        "id AS sk_id_curr", "int(id % 2) AS target", "int(id) AS kind"
    )
    data = TrainingSet.of(df, ["kind"], SETTINGS, folds=2)
    assert (
        cross_validate(data, replace(SETTINGS, max_rounds=1), str(tmp_path))
        .out_of_fold()
        .count()
        == 40
    )


def test_trees_reach_max_depth(data, tmp_path):
    settings = replace(SETTINGS, max_rounds=1, max_depth=8, min_leaf_rows=2)
    assert (
        Booster.fit(data.labelled_vectors, None, settings, str(tmp_path))
        .trees.trees[0]
        .depth
        == 8
    )


def test_labelled_rows_are_scored_out_of_fold(data, result):
    predictions_df = result.out_of_fold()
    assert pairwise_auc(predictions_df.select("target", "prediction").collect()) > 0.85
    for fold, model in result.models.items():
        holdout_df = model.with_probability(
            data.vectors.where(f"fold = {fold}"), "prediction"
        )
        assert_tables_equal(
            predictions_df.where(f"fold = {fold}"),
            holdout_df.select(*predictions_df.columns),
        )
        nodes_df = data.features.sparkSession.read.parquet(f"{model.folder}/trees/data")
        assert (
            nodes_df.selectExpr("max(nodeData.rawCount)").first()[0]
            == data.size - holdout_df.count()
        )


def test_mean_training_prediction_matches_default_rate(data, result):
    for fold, model in result.models.items():
        scored_df = model.with_probability(
            data.vectors.where(f"fold != {fold}"), "risk"
        )
        mean_score, default_rate = scored_df.selectExpr(
            "avg(risk)", "avg(target)"
        ).first()
        assert mean_score == pytest.approx(default_rate, abs=1e-5)


def test_models_are_independent_of_partitioning_and_row_order(data, result, tmp_path):
    repartitioned = replace(
        data, features=data.features.repartition(7).sortWithinPartitions("noise")
    )
    assert_tables_equal(
        cross_validate(repartitioned, SETTINGS, str(tmp_path)).out_of_fold(),
        result.out_of_fold(),
    )


def test_unlabelled_rows_get_mean_of_fold_predictions(result):
    rows = result.fold_average().collect()
    assert sorted(row.sk_id_curr for row in rows) == list(range(1000, 1200))
    assert all(
        row.prediction == pytest.approx(np.mean(row.fold_predictions)) for row in rows
    )
    assert any(len(set(row.fold_predictions)) == 3 for row in rows)


def test_early_stopped_model_achieves_best_validation_auc(data, result):
    for row in result.stopping_report().collect():
        assert row.best_round == row.valid_aucs.index(row.best_auc) + 1
        assert len(row.valid_aucs) == min(row.max_rounds, row.best_round + row.patience)
        assert compute_model_auc(
            result.models[row.fold], data.vectors.where(f"fold = {row.fold}")
        ) == pytest.approx(row.best_auc)


def test_learning_curve_at_round_two_matches_two_tree_model(data, tmp_path):
    curve = (
        cross_validate(data, SETTINGS, str(tmp_path / "long"), stop_early=False)
        .learning_curve()
        .collect()
    )
    points = {(fold, num_trees): aucs for fold, num_trees, *aucs in curve}
    assert set(points) == {
        (fold, num_trees) for fold in (1, 2, 3) for num_trees in range(1, 7)
    }
    train_df = data.vectors.where("fold != 2")
    valid_df = data.vectors.where("fold = 2")
    model = Booster.fit(
        train_df, None, replace(SETTINGS, max_rounds=2), str(tmp_path / "short")
    )
    assert points[2, 2] == pytest.approx(
        [compute_model_auc(model, train_df), compute_model_auc(model, valid_df)]
    )


def test_boosting_stops_early_and_saves_trees_up_to_best_round(data, tmp_path):
    train_df = data.vectors.where("fold != 1")
    valid_df = data.vectors.where("fold = 1")
    model = Booster.fit(
        train_df,
        valid_df,
        replace(SETTINGS, max_rounds=10_000, learning_rate=0.8),
        str(tmp_path),
    )
    assert 1 < model.rounds == len(model.valid_aucs) - SETTINGS.patience
    assert GBTClassificationModel.load(f"{tmp_path}/trees").getNumTrees == model.rounds


def test_warm_start_matches_single_fit_without_refitting_trees(
    data, tmp_path, monkeypatch
):
    rounds_per_fit = []
    original_fit = JavaEstimator._fit
    settings = replace(SETTINGS, learning_rate=0.15, patience=3)

    def spy_fit(estimator, df):
        rounds_per_fit.append(estimator.getMaxIter())
        return original_fit(estimator, df)

    monkeypatch.setattr(JavaEstimator, "_fit", spy_fit)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_PASS", 7)
    with data.cached_labelled() as labelled_df:
        train_df = labelled_df.where("fold != 1")
        valid_df = labelled_df.where("fold = 1")
        model = Booster.fit(
            train_df,
            valid_df,
            replace(settings, max_rounds=10_000),
            str(tmp_path / "continued"),
        )
        assert (
            sum(rounds_per_fit)
            == model.rounds + settings.patience
            > 4 * settings.patience
        )
        baseline = Booster.fit(
            train_df,
            None,
            replace(settings, max_rounds=sum(rounds_per_fit)),
            str(tmp_path / "unbroken"),
        )
        assert model.valid_aucs == pytest.approx(
            [row.auc for row in boosting.auc_by_round(valid_df, [], baseline.trees)]
        )
        assert compute_model_auc(model, valid_df) == pytest.approx(
            max(model.valid_aucs)
        )


def test_single_class_validation_set_keeps_all_trees(data, tmp_path):
    model = Booster.fit(
        data.vectors.where("fold != 1"),
        data.vectors.where("target = 0"),
        SETTINGS,
        str(tmp_path),
    )
    assert (model.rounds, model.valid_aucs) == (SETTINGS.max_rounds, ())


def test_feature_importance_ranks_signal_first_and_counts_all_splits(result):
    ranked = result.importance().orderBy("gain_rank").collect()
    assert ranked[0].feature == "signal"
    assert {row.feature for row in ranked[1:3]} == {"gap", "kind"}
    assert [(row.gain, row.split) for row in ranked if row.feature == "constant"] == [
        (0, 0)
    ]
    num_splits = sum(
        (model.trees.totalNumNodes - model.rounds) / 2
        for model in result.models.values()
    )
    assert 3 * sum(row.split for row in ranked) == pytest.approx(num_splits)


def test_saved_model_scores_match_across_raw_and_differently_encoded_inputs(
    spark, applicants, codes, data, tmp_path
):
    with pytest.raises(FileNotFoundError):
        DefaultModel.load(spark, str(tmp_path))
    trained = DefaultModel.train(
        data, Encoding(["kind"], codes), SETTINGS, str(tmp_path)
    )
    expected = trained.score(data.features).toArrow()
    loaded = DefaultModel.load(spark, str(tmp_path))
    other_encoding = Encoding(
        ["kind"], fit_label_codes(applicants, ["kind"], "(sk_id_curr + 1) % 5")
    )
    assert_tables_equal(loaded.score(data.features), expected)
    assert_tables_equal(loaded.score(applicants), expected)
    assert_tables_equal(
        loaded.score(other_encoding.apply(applicants), encoded_by=other_encoding),
        expected,
    )
    unseen_df = create_local_dataframe(
        spark, [(1, None, None, -inf, "unseen", inf, None)], SCHEMA
    )
    assert 0 < loaded.score(unseen_df).first().prediction < 1


def test_contributions_sum_to_log_odds_and_average_zero_on_training_set(
    spark, applicants, codes, data, tmp_path
):
    DefaultModel.train(
        data,
        Encoding(["kind"], codes),
        replace(SETTINGS, row_fraction=0.7),
        str(tmp_path),
    )
    explanations_df = DefaultModel.load(spark, str(tmp_path)).explain(
        applicants, keep=["sk_id_curr", "target", "signal"]
    )
    totals = Counter()
    for row in data.folds.assign(explanations_df).collect():
        assert row.prediction == pytest.approx(
            1 / (1 + np.exp(-row.base_log_odds - sum(row.contributions))), abs=1e-12
        )
        assert (
            row.contributions == sorted(row.contributions, reverse=True)
            and 0 not in row.contributions
        )
        assert row.signal < 1.5 or row.features[0] == "signal"
        if row.fold not in (None, 1):
            totals.update(dict(zip(row.features, row.contributions, strict=True)))
    assert "constant" not in totals and list(totals.values()) == pytest.approx(
        [0] * len(totals), abs=1e-9
    )


def test_fewer_predictors_allow_more_concurrent_fits(data):
    wide_data = replace(
        data, size=10**5 * data.features.sparkSession.sparkContext.defaultParallelism
    )
    wide_data = replace(
        wide_data, predictors=Predictors([f"x{index}" for index in range(600)], {})
    )
    assert wide_data.concurrent_fits == 2
    assert wide_data.subset(wide_data.predictors.names[:10]).concurrent_fits == min(
        10, data.concurrent_fits
    )


def test_auc_by_round_reads_each_row_once(spark, data, result):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented = replace(
        data, features=data.features.mapInArrow(count_rows, data.features.schema)
    )
    model = result.models[1]
    curve = [
        row.auc
        for row in boosting.auc_by_round(
            instrumented.vectors.where("fold = 1"), [], model.trees
        )
    ]
    assert curve == pytest.approx(model.valid_aucs[: model.rounds])
    assert rows_read.value == data.features.count()


def test_sparse_vectors_match_finite_values_and_omit_nulls(spark):
    numbers = (-inf, -1.0, None, np.nan, 0.0, -0.0, 1e-9, 1e305, inf)
    df = create_local_dataframe(
        spark,
        [(x, code) for x in numbers for code in (None, 3, 4, 8)],
        "x double, kind int",
    )
    predictors = Predictors(["x", "kind"], {"kind": [3, 8]}, 10)
    vectors_df = predictors.vectors(
        df.selectExpr("*", f"{predictors.values()} AS finite"), ["finite"], [0, 1]
    )
    for values, vector in vectors_df.collect():
        assert vector.toArray().tolist() == values
        assert vector.values.tolist() == [value for value in values if value]


def with_failing_constant_column(data):
    return replace(
        data,
        features=derive_columns(
            data.features, {"constant": "int(raise_error(string(sk_id_curr)))"}
        ),
    )


def test_out_of_fold_scoring_prunes_unused_predictors(data, result):
    assert_tables_equal(
        replace(result, data=with_failing_constant_column(data)).out_of_fold(),
        result.out_of_fold(),
    )
    for model in result.models.values():
        spark = data.features.sparkSession
        saved_positions = {row.position for row in model.splits(spark).collect()}
        assert (
            model.positions
            == Booster.load(spark, model.folder).positions
            == saved_positions
        )


def test_models_without_splits_score_every_row(data, tmp_path):
    cv_result = cross_validate(
        data.subset(["constant"]),
        replace(SETTINGS, max_rounds=1),
        str(tmp_path),
        stop_early=False,
    )
    assert (
        cv_result.out_of_fold().where("prediction BETWEEN 0 AND 1").count() == data.size
    )


def test_learning_curve_prunes_unused_predictors(data, result):
    curve = (
        replace(result, data=with_failing_constant_column(data))
        .learning_curve()
        .collect()
    )
    assert len(curve) == sum(model.rounds for model in result.models.values())
    for fold, num_trees, _, valid_auc in curve:
        assert valid_auc == pytest.approx(result.models[fold].valid_aucs[num_trees - 1])


def test_saved_model_prunes_unused_predictors(codes, data, tmp_path):
    model = DefaultModel.train(
        data, Encoding(["kind"], codes), SETTINGS, str(tmp_path), validate=False
    )
    expected = model.booster.with_probability(data.vectors, "prediction").select(
        "sk_id_curr", "prediction"
    )
    for method in (model.score, model.explain):
        assert_tables_equal(
            method(with_failing_constant_column(data).features).select(
                expected.columns
            ),
            expected,
        )


def test_fold_average_prunes_unused_predictors(data, result):
    actual = replace(result, data=with_failing_constant_column(data)).fold_average()
    for fold, model in result.models.items():
        expected = model.with_probability(
            data.vectors.where("target IS NULL"), "risk"
        ).select("sk_id_curr", "risk")
        assert_tables_equal(
            actual.selectExpr("sk_id_curr", f"fold_predictions[{fold - 1}] AS risk"),
            expected,
        )


def test_out_of_fold_rows_appends_score_without_join_or_shuffle(data, result):
    features_df = derive_columns(data.features, {"fold": "-1", "prediction": "noise"})
    actual = replace(result, data=replace(data, features=features_df)).out_of_fold_rows(
        "risk"
    )
    scores_df = result.out_of_fold().selectExpr("sk_id_curr", "prediction AS risk")
    assert_tables_equal(actual, features_df.join(scores_df, "sk_id_curr"))
    assert "Exchange" not in get_final_plan(actual)


def test_fits_run_sequentially_when_two_would_exceed_cache(data):
    large_data = replace(
        data,
        size=5 * 10**5 * data.features.sparkSession.sparkContext.defaultParallelism,
    )
    wide_data = replace(
        large_data, predictors=Predictors([f"x{index}" for index in range(600)], {})
    )
    assert (large_data.concurrent_fits, wide_data.concurrent_fits) == (2, 1)


@pytest.mark.parametrize("names", [["signal", "gap", "kind", "noise"], ["constant"]])
def test_auc_by_round_calls_transform_once_for_all_trees(
    data, tmp_path, monkeypatch, names
):
    df = data.subset(names).labelled_vectors
    settings = replace(SETTINGS, max_rounds=3, max_depth=5)
    model = Booster.fit(df, None, settings, str(tmp_path))
    expected = [
        compute_model_auc(
            replace(model, trees=boosting._truncate_ensemble(model.trees, num_trees)),
            df,
        )
        for num_trees in (1, 2, 3)
    ]
    transform_calls = []
    original_transform = JavaTransformer._transform

    def spy_transform(transformer, vectors_df):
        transform_calls.append(transformer)
        return original_transform(transformer, vectors_df)

    monkeypatch.setattr(JavaTransformer, "_transform", spy_transform)
    assert [
        row.auc for row in boosting.auc_by_round(df, [], model.trees)
    ] == pytest.approx(expected, abs=1e-12)
    assert len(transform_calls) == 1


@pytest.mark.parametrize("row_fraction", [1.0, 0.7])
def test_leaf_counts_cover_all_training_rows_and_rescan_only_when_subsampled(
    spark, codes, data, tmp_path, monkeypatch, row_fraction
):
    settings = replace(
        SETTINGS, max_rounds=5, max_depth=4, patience=1, row_fraction=row_fraction
    )
    with monkeypatch.context() as patch:
        if row_fraction == 1:
            patch.setattr(Booster, "with_leaves", stop)
        model = DefaultModel.train(
            data, Encoding(["kind"], codes), settings, str(tmp_path)
        )
    leaf_assignments = (
        model.booster.with_leaves(data.vectors.where("fold != 1"), "leaves")
        .select("leaves")
        .collect()
    )
    counts = Counter(
        leaf_key for row in leaf_assignments for leaf_key in enumerate(row.leaves)
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/leaf_rows.parquet"),
        [(*leaf_key, n) for leaf_key, n in counts.items()],
    )
