"""Hyperparameters and presets for the credit default model."""

from dataclasses import dataclass

SEED = 737851
NUM_FOLDS = 10


@dataclass(frozen=True)
class TreeSettings:
    """Gradient boosting hyperparameters; the defaults are the full production configuration.

    Training stops early after ``patience`` consecutive trees without improving validation AUC. Spark grows
    trees level-wise, so a non-zero ``max_leaves`` acts as a second depth limit. ``feature_fraction``
    is the fraction of predictors sampled per split and ``row_fraction`` the fraction of rows per tree.
    A leaf must hold at least ``min_leaf_rows`` rows and at least ``min_leaf_share`` of all rows.
    ``min_split_gain`` is in Spark's units, variance reduction per row. ``max_bins`` limits the split
    candidates of a numeric feature; it is raised as needed to cover the highest categorical cardinality.
    """

    max_rounds: int = 10_000
    learning_rate: float = 0.005134
    max_depth: int = 10
    max_leaves: int = 0
    patience: int = 100
    feature_fraction: float = 0.508716
    row_fraction: float = 1.0
    min_leaf_rows: int = 20
    min_leaf_share: float = 0.0
    min_split_gain: float = 0.0
    max_bins: int = 255
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.max_rounds, self.patience, self.max_depth, self.min_leaf_rows) < 1:
            raise ValueError(
                "max_rounds, patience, max_depth and min_leaf_rows must be at least 1"
            )
        if min(self.max_leaves or 2, self.max_bins) < 2:
            raise ValueError(
                "max_bins, and max_leaves if it is set, must be at least 2"
            )
        if not all(
            0 < value <= 1
            for value in (self.learning_rate, self.feature_fraction, self.row_fraction)
        ):
            raise ValueError(
                "learning_rate, feature_fraction and row_fraction must be above 0 and at most 1"
            )

    @property
    def depth(self) -> int:
        """The effective depth limit, given ``max_depth`` and ``max_leaves``."""
        return (
            min(self.max_depth, self.max_leaves.bit_length() - 1)
            if self.max_leaves
            else self.max_depth
        )


FULL = TreeSettings()
# A few rounds at a high learning rate capture the main signal in seconds, for trial runs and comparisons.
# Shallow trees with large leaves prevent overfitting on high-cardinality categorical features.
QUICK = TreeSettings(
    max_rounds=12,
    learning_rate=0.4,
    max_depth=2,
    patience=4,
    feature_fraction=0.3,
    min_leaf_share=0.02,
    max_bins=32,
)
# Roughly the same learning_rate * max_rounds as FULL, with a tenth of the rounds and shallower trees.
STANDARD = TreeSettings(
    max_rounds=1_000, learning_rate=0.05, max_depth=4, patience=30, max_bins=64
)

PRESETS = {"quick": QUICK, "standard": STANDARD, "full": FULL}
