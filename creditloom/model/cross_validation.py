"""K-fold cross-validation: per-fold models, their predictions and summary reports.

Each model's held-out fold is also used for early stopping, so its AUC is slightly optimistic.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.names import Sql, quote
from creditloom.model.boosting import ROUND_COLUMN, Booster, auc_by_round
from creditloom.model.folds import FOLD
from creditloom.model.metrics import roc_auc
from creditloom.model.settings import NUM_FOLDS, TreeSettings
from creditloom.model.training_set import TrainingSet
from creditloom.operators.columns import (
    derive_columns,
    split_by_label,
    summarize,
    union_by_name,
)
from creditloom.session import create_local_dataframe, map_concurrently
from creditloom.sources.schemas import APPLICANT_ID, TARGET
from creditloom.storage import join_path

PREDICTION = "prediction"
POOLED_FOLD = 0

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CrossValidationResult:
    """Models keyed by held-out fold (1-based), each trained on all the other folds."""

    data: TrainingSet
    settings: TreeSettings
    models: dict[int, Booster]

    def out_of_fold(self) -> DataFrame:
        """Compute the out-of-fold prediction for every labelled row in a single scan."""
        scored_df = self._scored(split_by_label(self._vectors, TARGET)[0])
        return scored_df.selectExpr(
            APPLICANT_ID, TARGET, FOLD, f"{self._own_score} AS {PREDICTION}"
        )

    def out_of_fold_rows(self, output_col: str) -> DataFrame:
        """Add the out-of-fold prediction to the full labelled rows as ``output_col``, avoiding a join and its shuffle."""
        labelled_df = derive_columns(
            split_by_label(self.data.features, TARGET)[0], {"_row": "struct(*)"}
        )
        vectors_df = self.data.predictors.vectors(
            labelled_df, [APPLICANT_ID, TARGET, "_row"], self._positions
        )
        return self._scored(self.data.folds.assign(vectors_df)).selectExpr(
            "_row.*", f"{self._own_score} AS {quote(output_col)}"
        )

    def fold_average(self) -> DataFrame:
        """Score unlabelled rows with every model, returning ``fold_predictions`` and their mean as the prediction."""
        return self._scored(split_by_label(self._vectors, TARGET)[1]).selectExpr(
            APPLICANT_ID,
            f"({' + '.join(self._columns)}) / {len(self.models)} AS {PREDICTION}",
            f"array({', '.join(self._columns)}) AS fold_predictions",
        )

    def learning_curve(self) -> DataFrame:
        """Return ``train_auc`` and ``valid_auc`` per fold and boosting round."""
        labelled_df, _ = split_by_label(self._vectors, TARGET)

        def compute_fold_curve(fold: int) -> list[tuple]:
            flagged_df = derive_columns(labelled_df, {"_valid": f"{FOLD} = {fold}"})
            model = self.models[fold]
            aucs = {
                (row[ROUND_COLUMN], row["_valid"]): row.auc
                for row in auc_by_round(flagged_df, ["_valid"], model.trees)
            }
            return [
                (fold, n, aucs.get((n, False)), aucs.get((n, True)))
                for n in range(1, model.rounds + 1)
            ]

        try:
            labelled_df.persist()
            curves = map_concurrently(
                self._spark, compute_fold_curve, self.models, self.data.concurrent_fits
            )
        finally:
            labelled_df.unpersist()
        schema = f"{FOLD} int, {ROUND_COLUMN} int, train_auc double, valid_auc double"
        return create_local_dataframe(
            self._spark, [point for curve in curves for point in curve], schema
        )

    def stopping_report(self) -> DataFrame:
        """Return each fold's validation AUC curve and the number of trees selected by early stopping."""
        stopping_params = (self.settings.max_rounds, self.settings.patience)
        rows = [
            (
                fold,
                *stopping_params,
                model.rounds,
                max(model.valid_aucs, default=None),
                model.valid_aucs,
            )
            for fold, model in self.models.items()
        ]
        schema = "fold int, max_rounds int, patience int, best_round int, best_auc double, valid_aucs array<double>"
        return create_local_dataframe(self._spark, rows, schema)

    def ranked_predictors(self) -> list[tuple[str, float, float]]:
        """List every predictor with its mean gain and mean number of splits per model, highest gain first."""
        splits_df = union_by_name(
            model.splits(self._spark) for model in self.models.values()
        )
        agg_exprs = {
            "gain": f"sum(gain) / {len(self.models)}",
            "split": f"count(1) / {len(self.models)}",
        }
        means_by_index = {
            index: means
            for index, *means in summarize(splits_df, ["position"], agg_exprs).collect()
        }
        importances = [
            (name, *means_by_index.get(index, (0.0, 0.0)))
            for index, name in enumerate(self.data.predictors.names)
        ]
        return sorted(importances, key=lambda entry: (-entry[1], entry[0]))

    def importance(self) -> DataFrame:
        """Return the feature importances from :meth:`ranked_predictors` as a DataFrame."""
        rows = [
            (*entry, rank) for rank, entry in enumerate(self.ranked_predictors(), 1)
        ]
        return create_local_dataframe(
            self._spark,
            rows,
            "feature string, gain double, split double, gain_rank int",
        )

    @property
    def _spark(self) -> SparkSession:
        return self.data.features.sparkSession

    @property
    def _positions(self) -> set[int]:
        return set().union(*(model.positions for model in self.models.values()))

    @property
    def _vectors(self) -> DataFrame:
        return self.data.vectors_of(self._positions)

    @property
    def _columns(self) -> list[str]:
        return [f"_fold_{fold}" for fold in self.models]

    @property
    def _own_score(self) -> Sql:
        branches = " ".join(
            f"WHEN {fold} THEN {name}" for fold, name in zip(self.models, self._columns)
        )
        return f"CASE {FOLD} {branches} END"

    def _scored(self, df: DataFrame) -> DataFrame:
        for name, model in zip(self._columns, self.models.values()):
            df = model.with_probability(df, name)
        return df


def cross_validate(
    training_set: TrainingSet,
    settings: TreeSettings,
    folder: str,
    stop_early: bool = True,
) -> CrossValidationResult:
    """Fit and save one model per fold, reusing any completed models in ``folder``.

    Because models are reused, each combination of training set and settings needs its own folder.
    """
    spark = training_set.features.sparkSession
    folds = range(1, training_set.folds.count + 1)
    with training_set.cached_labelled() as labelled_df:

        def fit_fold(fold: int) -> Booster:
            fold_folder = join_path(folder, f"fold_{fold}")
            if saved_model := Booster.load(spark, fold_folder):
                return saved_model
            train_df = labelled_df.where(f"{FOLD} != {fold}")
            valid_df = labelled_df.where(f"{FOLD} = {fold}")
            model = Booster.fit(
                train_df, valid_df if stop_early else None, settings, fold_folder
            )
            _log.info("fold %d: kept %d trees", fold, model.rounds)
            return model

        models = map_concurrently(spark, fit_fold, folds, training_set.concurrent_fits)
    return CrossValidationResult(training_set, settings, dict(zip(folds, models)))


def build_auc_report(predictions_df: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Return ``applicants``, ``defaults`` and ``auc`` per fold, plus a ``POOLED_FOLD`` row covering all folds."""
    labelled_df, _ = split_by_label(predictions_df, TARGET)
    exploded_df = labelled_df.selectExpr(
        TARGET, PREDICTION, f"explode(array({FOLD}, {POOLED_FOLD})) AS {FOLD}"
    )
    all_folds_df = create_local_dataframe(
        predictions_df.sparkSession,
        [(fold,) for fold in range(folds + 1)],
        f"{FOLD} int",
    )
    return all_folds_df.join(
        roc_auc(exploded_df, [FOLD], PREDICTION), FOLD, "left"
    ).selectExpr(
        FOLD,
        "coalesce(defaults + non_defaults, 0) AS applicants",
        "coalesce(defaults, 0) AS defaults",
        "auc",
    )
