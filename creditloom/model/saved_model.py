"""A single credit default model, persisted with all artifacts needed for scoring."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.model.boosting import Booster
from creditloom.model.cross_validation import PREDICTION
from creditloom.model.folds import FOLD, HOLDOUT_FOLD
from creditloom.model.predictors import FEATURES, Predictors
from creditloom.model.reasons import count_leaf_rows, with_feature_contributions
from creditloom.model.settings import TreeSettings
from creditloom.model.training_set import TrainingSet
from creditloom.operators.columns import require_columns
from creditloom.plans.encoding import Encoding
from creditloom.sources.schemas import APPLICANT_ID
from creditloom.storage import join_path, read_json, table_path, write_json, write_table

_PREDICTORS_FILE = "predictors.json"
_LEAF_ROWS_TABLE = "leaf_rows"


@dataclass(frozen=True)
class DefaultModel:
    """A fitted booster with its predictors and the categorical encoding of its training data."""

    booster: Booster
    predictors: Predictors
    encoding: Encoding

    @classmethod
    def train(
        cls,
        training_set: TrainingSet,
        encoding: Encoding,
        settings: TreeSettings,
        model_dir: str,
        validate: bool = True,
    ) -> "DefaultModel":
        """Fit a model and save it to ``model_dir``, overwriting any existing model.

        With ``validate``, ``HOLDOUT_FOLD`` is excluded from training and used for early stopping.
        """
        spark = training_set.features.sparkSession
        write_json(spark, join_path(model_dir, _PREDICTORS_FILE), None)
        with training_set.cached_labelled() as labelled_df:
            train_df, validation_df = labelled_df, None
            if validate:
                train_df, validation_df = labelled_df.where(
                    f"{FOLD} != {HOLDOUT_FOLD}"
                ), labelled_df.where(f"{FOLD} = {HOLDOUT_FOLD}")
            booster = Booster.fit(train_df, validation_df, settings, model_dir)
            write_table(
                count_leaf_rows(booster, train_df, sampled=settings.row_fraction < 1),
                model_dir,
                _LEAF_ROWS_TABLE,
            )
        encoding.save(model_dir)
        write_json(
            spark,
            join_path(model_dir, _PREDICTORS_FILE),
            asdict(training_set.predictors),
        )
        return cls(booster, training_set.predictors, encoding)

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether :meth:`train` finished saving a model to ``model_dir``."""
        return read_json(spark, join_path(model_dir, _PREDICTORS_FILE)) is not None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DefaultModel":
        """Load a model saved by :meth:`train`."""
        predictors = read_json(spark, join_path(model_dir, _PREDICTORS_FILE))
        booster = Booster.load(spark, model_dir)
        if predictors is None or booster is None:
            raise FileNotFoundError(f"no finished model in {model_dir}")
        return cls(booster, Predictors(**predictors), Encoding.load(spark, model_dir))

    def score(
        self,
        features_df: DataFrame,
        encoded_by: Encoding | None = None,
        keep: Sequence[str] = (APPLICANT_ID,),
    ) -> DataFrame:
        """Return the ``keep`` columns and each row's probability of default. Supports streaming DataFrames.

        Categorical columns may hold strings or the model's own codes. For a different build of the
        feature matrix, pass that build's encoding as ``encoded_by``.
        """
        return self._scored(features_df, encoded_by, keep).drop(FEATURES)

    def explain(
        self,
        features_df: DataFrame,
        encoded_by: Encoding | None = None,
        keep: Sequence[str] = (APPLICANT_ID,),
    ) -> DataFrame:
        """Return the output of :meth:`score` with feature contributions; see :mod:`creditloom.model.reasons`."""
        leaf_counts_df = features_df.sparkSession.read.parquet(
            table_path(self.booster.folder, _LEAF_ROWS_TABLE)
        )
        scored_df = self._scored(features_df, encoded_by, keep)
        return with_feature_contributions(
            scored_df, self.booster, leaf_counts_df, self.predictors.names
        ).drop(FEATURES)

    def _scored(
        self, features_df: DataFrame, encoded_by: Encoding | None, keep: Sequence[str]
    ) -> DataFrame:
        encoded_df = (
            self.encoding.apply(features_df)
            if encoded_by is None
            else self.encoding.translate(features_df, encoded_by)
        )
        require_columns(encoded_df, self.predictors.names)
        vectors_df = self.predictors.vectors(encoded_df, keep, self.booster.positions)
        return self.booster.with_probability(vectors_df, PREDICTION)
