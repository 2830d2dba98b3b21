"""Jobs that train and evaluate default-risk models, using the ``FULL`` settings unless overridden.

Jobs with the same ``output_dir`` share its feature matrix and fold models. An interrupted job
resumes from its completed models.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.names import quote
from creditloom.jobs.inputs import read_labelled_applicants
from creditloom.jobs.workspace import Workspace
from creditloom.model import result_files, selection
from creditloom.model.cross_validation import PREDICTION, build_auc_report
from creditloom.model.folds import FOLD, HOLDOUT_FOLD, Folds
from creditloom.model.result_files import SUFFIX
from creditloom.model.saved_model import DefaultModel
from creditloom.model.settings import NUM_FOLDS, FULL, SEED, TreeSettings
from creditloom.model.training_set import TrainingSet
from creditloom.operators.columns import find_columns, select_columns
from creditloom.operators.encode import apply_label_codes
from creditloom.plans import application, pos, previous
from creditloom.plans.matrix import load_matrix
from creditloom.session import run_actions_concurrently
from creditloom.sources.schemas import APPLICANT_ID, TARGET
from creditloom.sources.tables import LATER_EXPORT_PREFIX, Export
from creditloom.storage import join_path, create_scratch_dir, write_result, write_table

SEARCH_GRID = {
    "max_depth": (6, 10),
    "learning_rate": (0.005, 0.02),
    "min_leaf_rows": (20, 100),
    "feature_fraction": (0.25, 0.5),
}

_ID_AND_LABEL_COLUMNS = (APPLICANT_ID, TARGET)


def kfold_assign(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign labelled applicants to reproducible random folds of equal size."""
    labelled_df = read_labelled_applicants(spark, data_dir).select(APPLICANT_ID, TARGET)
    return Folds.of(labelled_df, folds, seed).assign(labelled_df)


def stratified_kfold_assign(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign labelled applicants to reproducible random folds, stratified by target."""
    labelled_df = read_labelled_applicants(spark, data_dir).select(APPLICANT_ID, TARGET)
    return Folds.of(labelled_df, folds, seed, stratify=True).assign(labelled_df)


def oof_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = FULL,
    suffix: str = SUFFIX,
) -> DataFrame:
    """Compute an out-of-fold prediction for every labelled applicant and write the out-of-fold file."""
    workspace = Workspace.open(spark, data_dir, output_dir)
    cv_result = workspace.cross_validation(settings)
    predictions = write_table(
        cv_result.out_of_fold(), workspace.folder, "oof_predictions"
    )
    result_files.write_out_of_fold(cv_result, workspace.folder, suffix)
    return predictions


def submission_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = FULL,
    suffix: str = SUFFIX,
) -> DataFrame:
    """Score unlabelled applicants by averaging the fold models' predictions, and write the submission file."""
    workspace = Workspace.open(spark, data_dir, output_dir)
    scores = write_table(
        workspace.cross_validation(settings).fold_average(),
        workspace.folder,
        "submission_scores",
    )
    result_files.write_submission(scores, workspace.folder, suffix)
    return scores.withColumnRenamed(PREDICTION, TARGET)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = FULL,
    suffix: str = SUFFIX,
) -> DataFrame:
    """Rank all features by mean gain across the fold models and write the importance file."""
    workspace = Workspace.open(spark, data_dir, output_dir)
    importance = workspace.cross_validation(settings).importance()
    result_files.write_importance(importance, workspace.folder, suffix)
    return importance


def open_schema_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = FULL,
    prefix: str = LATER_EXPORT_PREFIX,
) -> DataFrame:
    """Rank all features of the export under ``prefix`` by importance, flagging those from undeclared columns.

    The ranking and the AUC report are stored as tables; no result files are written.
    """
    workspace = Workspace.open(spark, data_dir, output_dir, prefix)
    cv_result = workspace.cross_validation(settings)
    predictions = write_table(
        cv_result.out_of_fold(), workspace.folder, "oof_predictions"
    )
    result_files.write_auc_report(predictions, workspace.folder)
    extra_pos_columns = workspace.export.undeclared("pos_cash_balance")
    shares = workspace.matrix.encoding.shares[pos.PREFIX]
    undeclared_features = workspace.export.undeclared("application_train")
    undeclared_features += [
        share.share_column(pos.PREFIX)
        for share in shares
        if share.column in extra_pos_columns
    ]
    importance = cv_result.importance()
    flagged_df = importance.select(
        "feature",
        importance.feature.isin(undeclared_features).alias("undeclared"),
        "gain",
        "split",
        "gain_rank",
    )
    return result_files.store_importance(flagged_df, workspace.folder)


def cross_validation_auc(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = FULL,
) -> DataFrame:
    """Write the out-of-fold predictions and report AUC per fold, with the pooled AUC as fold 0."""
    workspace = Workspace.open(spark, data_dir, output_dir)
    cv_result = workspace.cross_validation(settings)
    return build_auc_report(
        write_table(cv_result.out_of_fold(), workspace.folder, "oof_predictions")
    )


def stratified_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = FULL,
) -> DataFrame:
    """Return out-of-fold predictions from stratified folds, and write and log their AUC."""
    workspace = Workspace.open(spark, data_dir, output_dir)
    cv_result = workspace.cross_validation(settings, stratify=True)
    predictions = write_table(
        cv_result.out_of_fold(), workspace.folder, "stratified_oof_predictions"
    )
    result_files.write_auc_report(predictions, workspace.folder)
    return predictions


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = FULL,
) -> DataFrame:
    """Report training and validation AUC per iteration, without early stopping, to show where overfitting starts."""
    workspace = Workspace.open(spark, data_dir, output_dir)
    return workspace.cross_validation(settings, stop_early=False).learning_curve()


def early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = FULL,
) -> DataFrame:
    """Report each fold's validation AUC up to early stopping, and the number of trees to use for prediction."""
    return (
        Workspace.open(spark, data_dir, output_dir)
        .cross_validation(settings)
        .stopping_report()
    )


def train_default_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = FULL,
) -> DataFrame:
    """Train one model on 90% of the labelled applicants, save it as ``model``, and score all applicants."""
    workspace = Workspace.open(spark, data_dir, output_dir)
    training_set, model = workspace.train_model(settings)
    scores = _with_split_roles(
        model.score(training_set.features, keep=_ID_AND_LABEL_COLUMNS),
        training_set.folds,
    )
    return write_table(scores, workspace.folder, "model_scores")


def score_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = FULL,
) -> DataFrame:
    """Train and save one model, then write each applicant's score and feature contributions, most adverse first."""
    workspace = Workspace.open(spark, data_dir, output_dir)
    training_set, model = workspace.train_model(settings)
    explanations = _with_split_roles(
        model.explain(training_set.features, keep=_ID_AND_LABEL_COLUMNS),
        training_set.folds,
    )
    return write_table(explanations, workspace.folder, "score_reasons")


def score_applicants(
    spark: SparkSession, matrix_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stored feature matrix with a saved model; no raw inputs or training data are required."""
    matrix = load_matrix(spark, matrix_dir)
    return write_result(
        DefaultModel.load(spark, model_dir).score(matrix.rows, matrix.encoding),
        output_dir,
        "scores",
    )


def explain_applicants(
    spark: SparkSession, matrix_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stored feature matrix with a saved model and write the feature contributions for each score."""
    matrix = load_matrix(spark, matrix_dir)
    return write_result(
        DefaultModel.load(spark, model_dir).explain(matrix.rows, matrix.encoding),
        output_dir,
        "score_reasons",
    )


def score_later_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = FULL,
    prefix: str = LATER_EXPORT_PREFIX,
) -> DataFrame:
    """Train on the first export and score the one under ``prefix``, whose label encoding and share columns differ.

    ``category_codes`` and ``channel_shares`` are remapped to the model's encoding by exact string match.
    """
    train_workspace = Workspace.open(spark, data_dir, output_dir)
    score_workspace = Workspace(
        Export(spark, data_dir, prefix, extra_columns=False),
        join_path(train_workspace.folder, "later"),
    )
    (_, model), matrix = run_actions_concurrently(
        spark,
        lambda: train_workspace.train_model(settings),
        lambda: score_workspace.matrix,
    )
    scores = score_applicants(
        spark,
        score_workspace.folder,
        train_workspace.model_folder,
        score_workspace.folder,
    )
    remapped_df = model.encoding.translate(matrix.rows, matrix.encoding).selectExpr(
        *_ID_AND_LABEL_COLUMNS,
        f"array({', '.join(map(quote, model.encoding.categorical))}) AS category_codes",
        f"{model.encoding.share_list(previous.PREFIX, ['channel_type'])} AS channel_shares",
    )
    return remapped_df.join(scores, APPLICANT_ID)


def permutation_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = FULL
) -> DataFrame:
    """Compute each application feature's permutation importance: the drop in holdout AUC when it is shuffled."""
    labelled_df = read_labelled_applicants(spark, data_dir)
    categorical_columns = application.get_categorical_columns(labelled_df)
    encoded_df = apply_label_codes(
        labelled_df, application.category_codes(labelled_df), categorical_columns
    )
    training_set = TrainingSet.of(encoded_df, categorical_columns, settings)
    return selection.permutation_importance(
        training_set, settings, create_scratch_dir(spark, "model")
    )


def feature_elimination(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = FULL,
    folds: int = NUM_FOLDS,
    keep_share: float = selection.KEEP_SHARE,
    tolerance: float = selection.AUC_TOLERANCE,
) -> DataFrame:
    """Recursively eliminate the least important features and write the reduced matrix.

    Each step retains a ``keep_share`` fraction of the features. Elimination continues while
    cross-validated AUC stays within ``tolerance`` of the best.
    """
    workspace = Workspace.open(spark, data_dir, output_dir)
    training_set = workspace.training_set(settings, folds, stratify=True)
    folder = workspace.models_folder(settings, folds=folds, keep_share=keep_share)
    steps = selection.eliminate_predictors(
        training_set, settings, folder, keep_share, tolerance
    )
    selected_features = steps.where("selected").first().features
    write_table(
        select_columns(
            training_set.features, [APPLICANT_ID, TARGET, *selected_features]
        ),
        workspace.folder,
        "reduced_matrix",
    )
    return steps


def parameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = FULL,
    grid: Mapping[str, Sequence] = SEARCH_GRID,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Run a grid search over tree hyperparameters and write the combinations ranked by cross-validated AUC."""
    workspace = Workspace.open(spark, data_dir, output_dir)
    training_set = workspace.training_set(settings, folds, stratify=True)
    folder = workspace.models_folder(settings, folds=folds, grid=list(grid.items()))
    ranking = selection.search_settings(training_set, settings, grid, folder)
    return write_table(ranking.coalesce(1), workspace.folder, "parameter_search")


def _with_split_roles(scores: DataFrame, folds: Folds) -> DataFrame:
    role_expr = f"CASE WHEN {TARGET} IS NULL THEN 'score' WHEN {FOLD} = {HOLDOUT_FOLD} THEN 'valid' ELSE 'train' END AS role"
    return folds.assign(scores).selectExpr(
        *_ID_AND_LABEL_COLUMNS,
        role_expr,
        *find_columns(scores, exclude=_ID_AND_LABEL_COLUMNS),
    )
