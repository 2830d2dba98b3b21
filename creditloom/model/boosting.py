"""Spark ML gradient-boosted trees with staged predictions and early stopping on AUC.

An ensemble's margin is the weighted sum of its tree predictions, and represents half the log-odds of default.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession

from creditloom.functions.arrays import array_literal, cumulative_sum
from creditloom.functions.names import literal, quote
from creditloom.model.metrics import roc_auc
from creditloom.model.predictors import FEATURES, get_max_cardinality
from creditloom.model.settings import TreeSettings
from creditloom.operators.columns import derive_columns, summarize
from creditloom.sources.schemas import TARGET
from creditloom.storage import join_path, read_json, get_shared_dir, write_json

ROUND_COLUMN = "boost_round"

_TREES_DIR = "trees"
_MANIFEST_FILE = "boosting.json"
_RAW_PREDICTION_COLUMN = "_raw"
_MARGIN_COLUMN = "_margin"
_RESIDUAL_COLUMN = "_residual"
_COPIES_COLUMN = "_copies"
# Number of boosting rounds evaluated per AUC pass. Bounds the row width and the shuffle size.
_ROUNDS_PER_PASS = 50
# The subset of Spark's saved tree node schema that this module reads.
_NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int, split: struct<featureIndex: int>>"""


@dataclass(frozen=True)
class Booster:
    """An ensemble saved in ``folder``, with the validation AUC curve used for early stopping, if any.

    Spark does not initialize boosting from the base rate, so small ensembles overestimate risk. ``offset`` is added
    to the log-odds to calibrate the mean training score to the training default rate; it does not affect ranking.
    """

    trees: GBTClassificationModel
    folder: str
    valid_aucs: tuple[float, ...]
    offset: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        valid_df: DataFrame | None,
        settings: TreeSettings,
        folder: str,
    ) -> "Booster":
        """Fit an ensemble and save it as a Spark ML model. If ``valid_df`` is given, stop early on its AUC."""
        spark = train_df.sparkSession
        if valid_df is None:
            trees = _fit_gbt(train_df, settings, settings.max_rounds)
            valid_aucs = []
        else:
            trees, valid_aucs = _fit_with_early_stopping(train_df, valid_df, settings)
        offset = _fit_calibration_offset(_with_margin(train_df, trees))
        write_json(spark, join_path(folder, _MANIFEST_FILE), None)
        trees.write().overwrite().save(join_path(folder, _TREES_DIR))
        write_json(
            spark,
            join_path(folder, _MANIFEST_FILE),
            {"valid_aucs": valid_aucs, "offset": offset},
        )
        return cls(trees, folder, tuple(valid_aucs), offset)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Booster | None":
        """Load the ensemble saved in ``folder``, or return ``None`` if it holds no completed fit."""
        manifest = read_json(spark, join_path(folder, _MANIFEST_FILE))
        if manifest is None:
            return None
        trees = GBTClassificationModel.load(join_path(folder, _TREES_DIR))
        return cls(trees, folder, tuple(manifest["valid_aucs"]), manifest["offset"])

    @property
    def rounds(self) -> int:
        """The number of trees."""
        return self.trees.getNumTrees

    @property
    def positions(self) -> set[int]:
        """The indices of the features used in at least one split. Other features cannot affect a score."""
        return set(self.trees.featureImportances.indices.tolist())

    def with_probability(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the probability of default as column ``name``."""
        probability = f"1 / (1 + exp(-2 * {_MARGIN_COLUMN} - {literal(self.offset)}))"
        return derive_columns(_with_margin(rows, self.trees), {name: probability}).drop(
            _MARGIN_COLUMN
        )

    def with_leaves(self, rows: DataFrame, name: str) -> DataFrame:
        """Add an array column with the row's leaf index in each tree. Leaves are indexed from left to right."""
        return _with_leaf_indices(rows, self.trees.copy(), name)

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Read the saved nodes. Within each ``tree``, node ids follow a preorder traversal."""
        nodes_df = spark.read.schema(_NODE_SCHEMA).parquet(
            join_path(self.folder, _TREES_DIR, "data")
        )
        return nodes_df.selectExpr(
            "treeID AS tree", "nodeData.*", "nodeData.split.featureIndex AS position"
        ).drop("split")

    def splits(self, spark: SparkSession) -> DataFrame:
        """Return the feature index (``position``) and loss reduction (``gain``) of every split."""
        return (
            self.nodes(spark)
            .where("leftChild >= 0")
            .selectExpr("position", "gain * rawCount AS gain")
        )


def auc_by_round(
    rows: DataFrame,
    keys: Sequence[str],
    trees: GBTClassificationModel,
    skip_rounds: int = 0,
) -> Iterator[Row]:
    """Yield the exact ``auc`` per key and ``ROUND_COLUMN`` in round order, omitting the first ``skip_rounds``."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    for start in range(skip_rounds, trees.getNumTrees, _ROUNDS_PER_PASS):
        tree_range = range(start, min(start + _ROUNDS_PER_PASS, trees.getNumTrees))
        # Ranking scans its input several times, so persist it to avoid rescoring the wide rows on each scan.
        outputs_df = _count_by_tree_outputs(rows, keys, trees, tree_range).coalesce(
            parallelism
        )
        try:
            staged_df = _compute_staged_margins(
                outputs_df.persist(), keys, trees, tree_range
            )
            auc_rows = roc_auc(
                staged_df, [ROUND_COLUMN, *keys], _MARGIN_COLUMN, _COPIES_COLUMN
            ).collect()
        finally:
            outputs_df.unpersist()
        yield from sorted(auc_rows, key=lambda row: row[ROUND_COLUMN])


def best_round(scores: Sequence[float], patience: int) -> int:
    """Return the best round (1-based), stopping after ``patience`` consecutive rounds without improvement."""
    best_index = 0
    for index, score in enumerate(scores):
        if index - best_index > patience:
            break
        if score > scores[best_index]:
            best_index = index
    return best_index + 1


def _fit_with_early_stopping(
    train_df: DataFrame, valid_df: DataFrame, settings: TreeSettings
) -> tuple[GBTClassificationModel, list[float]]:
    """Boost until validation AUC has not improved for ``settings.patience`` rounds, then truncate to the best round.

    After the initial fit, trees are added only as the stopping rule requires; none is fitted or evaluated twice.
    If the validation set is missing a class, all trees are kept.
    """
    trees, valid_aucs = (
        _fit_gbt(train_df, settings, min(3 * settings.patience, settings.max_rounds)),
        [],
    )
    while True:
        valid_aucs += [
            row.auc
            for row in auc_by_round(valid_df, [], trees, len(valid_aucs))
            if row.auc is not None
        ]
        best_num_rounds = (
            best_round(valid_aucs, settings.patience)
            if valid_aucs
            else settings.max_rounds
        )
        required_rounds = min(best_num_rounds + settings.patience, settings.max_rounds)
        if required_rounds <= trees.getNumTrees:
            return (
                _truncate_ensemble(trees, best_num_rounds),
                valid_aucs[:required_rounds],
            )
        trees = _continue_boosting(
            train_df,
            trees,
            settings,
            min(required_rounds, trees.getNumTrees + settings.patience),
        )


def _fit_gbt(
    train_df: DataFrame, settings: TreeSettings, num_rounds: int
) -> GBTClassificationModel:
    # Large ensembles checkpoint their intermediate predictions to the shared directory.
    get_shared_dir(train_df.sparkSession)
    estimator = GBTClassifier(
        labelCol=TARGET,
        maxIter=num_rounds,
        checkpointInterval=25,
        **_tree_options(train_df, settings),
    )
    return _configure_model_columns(
        estimator.setStepSize(settings.learning_rate)
        .setSeed(settings.seed)
        .fit(train_df)
    )


def _continue_boosting(
    train_df: DataFrame,
    trees: GBTClassificationModel,
    settings: TreeSettings,
    total_rounds: int,
) -> GBTClassificationModel:
    """Extend an ensemble by fitting single trees to the same log-loss gradient, as Spark ML has no warm start."""
    base_df = _with_margin(train_df, trees).selectExpr(
        FEATURES, f"2 * {TARGET} - 1 AS _sign", f"{_MARGIN_COLUMN} AS _start"
    )
    gradient = {
        _RESIDUAL_COLUMN: f"4 * _sign / (1 + exp(2 * _sign * (_start + {_MARGIN_COLUMN})))"
    }
    estimator = GBTRegressor(
        labelCol=_RESIDUAL_COLUMN, maxIter=1, **_tree_options(train_df, settings)
    )
    new_trees = []
    try:
        base_df.persist()
        for index in range(trees.getNumTrees, total_rounds):
            scored_df = (
                _with_margin(base_df, _build_ensemble(new_trees))
                if new_trees
                else derive_columns(base_df, {_MARGIN_COLUMN: "0D"})
            )
            (tree,) = (
                estimator.setSeed(settings.seed + index)
                .fit(derive_columns(scored_df, gradient))
                ._java_obj.trees()
            )
            new_trees.append((tree, settings.learning_rate))
    finally:
        base_df.unpersist()
    return _build_ensemble(
        [*_get_weighted_trees(trees, range(trees.getNumTrees)), *new_trees]
    )


def _tree_options(train_df: DataFrame, settings: TreeSettings) -> dict[str, Any]:
    return {
        "featuresCol": FEATURES,
        "maxDepth": settings.depth,
        "maxBins": max(settings.max_bins, get_max_cardinality(train_df)),
        "minInstancesPerNode": settings.min_leaf_rows,
        "minWeightFractionPerNode": settings.min_leaf_share,
        "minInfoGain": settings.min_split_gain,
        "featureSubsetStrategy": str(float(settings.feature_fraction)),
        "subsamplingRate": settings.row_fraction,
    }


def _fit_calibration_offset(train_df: DataFrame) -> float:
    """Find the log-odds offset by bisection over a margin histogram, whose size is independent of the row count."""
    binned_df = derive_columns(train_df, {"_bin": f"round({_MARGIN_COLUMN}, 2)"})
    histogram_df = summarize(
        binned_df,
        ["_bin"],
        {"mean": f"avg({_MARGIN_COLUMN})", "rows": "count(1)", "bad": f"sum({TARGET})"},
    )
    _, margins, row_counts, default_counts = np.array(sorted(histogram_df.collect())).T
    low, high = -10.0, 10.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        overpredicts = (
            row_counts @ (1 + np.tanh(margins + middle / 2)) / 2 > default_counts.sum()
        )
        low, high = (low, middle) if overpredicts else (middle, high)
    return low


def _with_margin(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(rows).select(
        *map(quote, rows.columns),
        vector_to_array(_RAW_PREDICTION_COLUMN)[1].alias(_MARGIN_COLUMN),
    )


def _with_leaf_indices(
    rows: DataFrame, trees: GBTClassificationModel, name: str
) -> DataFrame:
    leaves_df = trees.setLeafCol(name).transform(rows).drop(_RAW_PREDICTION_COLUMN)
    return leaves_df.withColumn(name, vector_to_array(name).cast("array<int>"))


def _count_by_tree_outputs(
    rows: DataFrame,
    keys: Sequence[str],
    trees: GBTClassificationModel,
    tree_range: range,
) -> DataFrame:
    """Count rows grouped by keys, target, the margin before ``tree_range``, and the output of each tree in it."""
    rows = (
        _with_margin(rows, _truncate_ensemble(trees, tree_range.start))
        if tree_range.start
        else derive_columns(rows, {_MARGIN_COLUMN: "0D"})
    )
    weighted_trees = _get_weighted_trees(trees, tree_range)
    # Each model transform deserializes the whole vector, so use a single model to get all the leaf indices.
    leaves_df = _with_leaf_indices(rows, _build_ensemble(weighted_trees), "_leaves")
    output_exprs = {
        f"_{index}": f"{array_literal(_get_leaf_values(tree))}[_leaves[{index - tree_range.start}]]"
        for index, (tree, _) in zip(tree_range, weighted_trees)
    }
    return summarize(
        derive_columns(leaves_df, output_exprs),
        [*keys, TARGET, _MARGIN_COLUMN, *output_exprs],
        {_COPIES_COLUMN: "count(1)"},
    )


def _get_leaf_values(tree: Any) -> list[float]:
    """Parse a tree's leaf predictions, left to right, from its debug string, which preserves full precision."""
    return [
        float(output) for output in re.findall(r"Predict: (\S+)", tree.toDebugString())
    ]


def _compute_staged_margins(
    outputs_df: DataFrame,
    keys: Sequence[str],
    trees: GBTClassificationModel,
    tree_range: range,
) -> DataFrame:
    """Explode each row of :func:`_count_by_tree_outputs` into one row per tree, with the cumulative margin."""
    weighted_outputs = [
        f"{literal(weight)} * _{index}"
        for index, (_, weight) in zip(
            tree_range, _get_weighted_trees(trees, tree_range)
        )
    ]
    cumsum_expr = cumulative_sum(
        f"array({', '.join(weighted_outputs)})", len(weighted_outputs)
    )
    staged_df = outputs_df.selectExpr(
        *keys, TARGET, _COPIES_COLUMN, _MARGIN_COLUMN, f"{cumsum_expr} AS _added"
    )
    exploded_df = derive_columns(
        staged_df,
        {ROUND_COLUMN: f"explode(sequence({tree_range.start + 1}, {tree_range.stop}))"},
    )
    return derive_columns(
        exploded_df,
        {
            _MARGIN_COLUMN: f"{_MARGIN_COLUMN} + _added[{ROUND_COLUMN} - {tree_range.start + 1}]"
        },
    )


def _get_weighted_trees(
    trees: GBTClassificationModel, tree_range: range
) -> list[tuple[Any, float]]:
    java_trees = trees._java_obj.trees()
    weights = trees._java_obj.treeWeights()
    return [(java_trees[index], weights[index]) for index in tree_range]


def _truncate_ensemble(
    trees: GBTClassificationModel, count: int
) -> GBTClassificationModel:
    return _build_ensemble(_get_weighted_trees(trees, range(count)))


def _build_ensemble(
    weighted_trees: Sequence[tuple[Any, float]],
) -> GBTClassificationModel:
    """Build an ensemble from weighted trees using Spark ML's public JVM constructor, which PySpark does not wrap."""
    gateway = SparkContext.getOrCreate()._gateway
    tree_class = getattr(
        gateway.jvm, "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
    )
    trees = gateway.new_array(tree_class, len(weighted_trees))
    weights = gateway.new_array(gateway.jvm.double, len(weighted_trees))
    for index, (tree, weight) in enumerate(weighted_trees):
        trees[index], weights[index] = tree, float(weight)
    model_class = getattr(
        gateway.jvm, "org.apache.spark.ml.classification.GBTClassificationModel"
    )
    return _configure_model_columns(
        GBTClassificationModel(model_class("default_model", trees, weights))
    )


def _configure_model_columns(trees: GBTClassificationModel) -> GBTClassificationModel:
    return (
        trees.setFeaturesCol(FEATURES)
        .setRawPredictionCol(_RAW_PREDICTION_COLUMN)
        .setProbabilityCol("")
        .setPredictionCol("")
    )
