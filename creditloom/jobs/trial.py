"""Trial runs of the model jobs, using all rows and folds with the ``QUICK`` settings (a few shallow trees).

They take minutes instead of the hours a production run needs, which suits smoke testing a new export or deployment.
"""

from functools import partial

from creditloom.jobs import full_run, modelling, review
from creditloom.model.settings import QUICK

SEARCH_GRID = {
    "max_depth": (1, 2),
    "min_leaf_share": (0.02, 0.1),
    "feature_fraction": (0.25, 0.5),
}

default_risk_run = partial(full_run.default_risk_run, settings=QUICK)
oof_predictions = partial(modelling.oof_predictions, settings=QUICK)
submission_scores = partial(modelling.submission_scores, settings=QUICK)
feature_importance = partial(modelling.feature_importance, settings=QUICK)
open_schema_importance = partial(modelling.open_schema_importance, settings=QUICK)
cross_validation_auc = partial(modelling.cross_validation_auc, settings=QUICK)
stratified_cross_validation = partial(
    modelling.stratified_cross_validation, settings=QUICK
)
learning_curve = partial(modelling.learning_curve, settings=QUICK)
early_stopping = partial(modelling.early_stopping, settings=QUICK)
train_default_model = partial(modelling.train_default_model, settings=QUICK)
score_reasons = partial(modelling.score_reasons, settings=QUICK)
score_later_export = partial(modelling.score_later_export, settings=QUICK)
permutation_importance = partial(modelling.permutation_importance, settings=QUICK)
feature_elimination = partial(
    modelling.feature_elimination, settings=QUICK, keep_share=0.25
)
parameter_search = partial(modelling.parameter_search, settings=QUICK, grid=SEARCH_GRID)
score_bands = partial(review.score_bands, settings=QUICK)
