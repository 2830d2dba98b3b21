"""Explain scores with per-feature contributions along each tree's decision path.

A node's value is its tree's mean log-odds contribution over the training rows that reach the node. Each
split on a row's path attributes the change in that value to the split feature. The contributions sum exactly
to the row's log-odds minus the mean log-odds of the training set.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.names import literal
from creditloom.model.boosting import Booster
from creditloom.operators.columns import derive_columns, summarize

_REASONS_TYPE = "array<struct<feature: string, contribution: double>>"


def count_leaf_rows(
    booster: Booster, train_df: DataFrame, sampled: bool = True
) -> DataFrame:
    """Count the training ``rows`` per ``tree`` and ``leaf``.

    Trees fitted on all of ``train_df`` already store these counts. If rows were ``sampled``, it is rescanned.
    """
    if not sampled:
        leaves_df = booster.nodes(train_df.sparkSession).where("leftChild < 0")
        leaf_index_expr = "row_number() OVER (PARTITION BY tree ORDER BY id) - 1"
        return leaves_df.selectExpr(
            "tree", f"{leaf_index_expr} AS leaf", "rawCount AS rows"
        )
    leaf_assignments_df = booster.with_leaves(train_df, "_leaves").selectExpr(
        "posexplode(_leaves) AS (tree, leaf)"
    )
    return summarize(leaf_assignments_df, ["tree", "leaf"], {"rows": "count(1)"})


def with_feature_contributions(
    vectors_df: DataFrame,
    booster: Booster,
    leaf_counts_df: DataFrame,
    feature_names: list[str],
) -> DataFrame:
    """Add ``base_log_odds``, the ``features`` that affect each row's log-odds, and their ``contributions``.

    Features are sorted by descending contribution (top rejection reason first), then by name. No shuffle is needed.
    """
    spark = vectors_df.sparkSession
    trees = _build_tree_arrays(spark, booster, leaf_counts_df)
    broadcast_trees = spark.sparkContext.broadcast(trees)
    name_ranks = np.argsort(np.argsort(feature_names))

    @F.arrow_udf(_REASONS_TYPE)
    def compute_contributions(leaves: pa.Array) -> pa.Array:
        contributions = np.zeros((len(leaves), len(feature_names)))
        for tree, leaf_indices in zip(
            broadcast_trees.value,
            leaves.flatten().to_numpy().reshape(len(leaves), -1).T,
        ):
            row_indices = np.arange(len(leaves))
            nodes = tree["leaves"][leaf_indices]
            while (has_parent := nodes > 0).any():
                row_indices = row_indices[has_parent]
                children = nodes[has_parent]
                nodes = tree["parents"][children]
                contributions[row_indices, tree["positions"][nodes]] += (
                    tree["values"][children] - tree["values"][nodes]
                )
        row_indices, feature_indices = np.nonzero(contributions)
        feature_indices = feature_indices[
            np.lexsort(
                [
                    name_ranks[feature_indices],
                    -contributions[row_indices, feature_indices],
                    row_indices,
                ]
            )
        ]
        fields = [
            pa.array(feature_names).take(feature_indices),
            contributions[row_indices, feature_indices],
        ]
        entries = pa.StructArray.from_arrays(fields, ["feature", "contribution"])
        return pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(len(leaves) + 1)), entries
        )

    explained_df = booster.with_leaves(vectors_df, "_reasons").withColumn(
        "_reasons", compute_contributions("_reasons")
    )
    base_log_odds = booster.offset + float(sum(tree["values"][0] for tree in trees))
    reason_exprs = {
        "features": "_reasons.feature",
        "contributions": "_reasons.contribution",
    }
    return derive_columns(
        explained_df, {"base_log_odds": literal(base_log_odds), **reason_exprs}
    ).drop("_reasons")


def _build_tree_arrays(
    spark: SparkSession, booster: Booster, leaf_counts_df: DataFrame
) -> list[dict[str, np.ndarray]]:
    """Collect each tree as node arrays. Their size depends on the model, not on the size of the training set."""
    nodes = booster.nodes(spark).toArrow().to_pandas()
    counts_by_tree = leaf_counts_df.toArrow().to_pandas().groupby("tree")
    trees = []
    for (tree_id, tree), weight in zip(
        nodes.sort_values("id").groupby("tree"), booster.trees.treeWeights, strict=True
    ):
        children = tree[["leftChild", "rightChild"]].to_numpy()
        leaves = np.flatnonzero(children[:, 0] < 0)
        leaf_counts = counts_by_tree.get_group(tree_id)
        row_counts = np.zeros(len(tree))
        parents = np.zeros(len(tree), int)
        row_counts[leaves[leaf_counts["leaf"]]] = leaf_counts["rows"]
        values = 2 * weight * tree["prediction"].to_numpy()
        for node in np.flatnonzero(children[:, 0] >= 0)[::-1]:
            child_ids = children[node]
            parents[child_ids], row_counts[node] = node, row_counts[child_ids].sum()
            values[node] = np.average(values[child_ids], weights=row_counts[child_ids])
        trees.append(
            {
                "leaves": leaves,
                "parents": parents,
                "values": values,
                "positions": tree["position"].to_numpy(),
            }
        )
    return trees
