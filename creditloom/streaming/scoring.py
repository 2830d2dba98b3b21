"""Real-time scoring using only features from the application itself."""

from pyspark.sql import DataFrame

from creditloom.model.saved_model import DefaultModel
from creditloom.model.settings import TreeSettings
from creditloom.model.training_set import TrainingSet
from creditloom.plans import application
from creditloom.plans.encoding import Encoding


def train_application_model(
    labelled_df: DataFrame, settings: TreeSettings, model_dir: str
) -> DefaultModel:
    """Fit and save a model on cleaned applications. Peer features are excluded because they depend on other rows."""
    input_df = application.drop_unused_columns(labelled_df)
    encoding = Encoding(
        application.get_categorical_columns(input_df),
        application.category_codes(input_df),
    )
    features_df = application.encode(
        application.with_row_level_features(labelled_df), encoding.codes
    )
    training_set = TrainingSet.of(features_df, encoding.categorical, settings)
    return DefaultModel.train(
        training_set, encoding, settings, model_dir, validate=False
    )


def score_applications(applications_df: DataFrame, model: DefaultModel) -> DataFrame:
    """Clean raw applications and predict the probability of default, identically for streaming and batch input."""
    return model.score(
        application.with_row_level_features(application.applicants(applications_df))
    )
