"""Prepare a feature table for model training."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from creditloom.model.folds import Folds
from creditloom.model.predictors import Predictors
from creditloom.model.settings import NUM_FOLDS, TreeSettings
from creditloom.operators.columns import split_by_label
from creditloom.session import WIDE_TABLE_SETTINGS, run_actions_concurrently, tuned
from creditloom.sources.schemas import APPLICANT_ID, TARGET

# Each tree level runs a Spark job that sends one histogram per task, so avoid very small tasks.
_ROWS_PER_TASK = 25_000
# A fit caches four bytes per value, plus a per-row overhead equivalent to about this many values.
_ROW_OVERHEAD_VALUES = 40
_CACHED_VALUES_PER_CORE = 50_000_000
# Above this size, two copies spill from the cache of a core with 2 GB and are read from disk for every tree level.
_SINGLE_FIT_VALUES_PER_CORE = 150_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Numeric ``features`` with their predictors and folds; ``size`` rows are labelled, the rest are to be scored."""

    features: DataFrame
    predictors: Predictors
    folds: Folds
    size: int

    @classmethod
    def of(
        cls,
        features: DataFrame,
        categorical: Sequence[str],
        settings: TreeSettings,
        folds: int = NUM_FOLDS,
        stratify: bool = False,
    ) -> "TrainingSet":
        """Derive predictors and folds from a feature table, reading only its ID, target and categorical columns."""
        labelled_df, _ = split_by_label(features, TARGET)
        predictors, cv_folds, num_labelled = run_actions_concurrently(
            features.sparkSession,
            lambda: Predictors.of(labelled_df, categorical),
            lambda: Folds.of(labelled_df, folds, settings.seed, stratify),
            labelled_df.count,
        )
        if num_labelled < 2:
            raise ValueError("at least two labelled rows are needed to fit a model")
        return cls(features, predictors, cv_folds, num_labelled)

    @cached_property
    def vectors(self) -> DataFrame:
        """The applicant ID, target, fold and feature vector of every row."""
        return self.vectors_of(range(len(self.predictors.names)))

    def vectors_of(self, feature_indices: Iterable[int]) -> DataFrame:
        """Return :attr:`vectors` with only ``feature_indices`` populated, for models that use no other predictors."""
        return self.folds.assign(
            self.predictors.vectors(
                self.features, [APPLICANT_ID, TARGET], feature_indices
            )
        )

    @property
    def labelled_vectors(self) -> DataFrame:
        """The vectors with a non-null target, read from the cache when available."""
        return (
            self._labelled
            if self._labelled.is_cached
            else split_by_label(self.vectors, TARGET)[0]
        )

    @property
    def concurrent_fits(self) -> int:
        """The number of concurrent fits. Each caches its own copy of the data, so large datasets allow only one or two."""
        num_cores = self.features.sparkSession.sparkContext.defaultParallelism
        num_values = self.size * (len(self.predictors.names) + _ROW_OVERHEAD_VALUES)
        if num_values > num_cores * _SINGLE_FIT_VALUES_PER_CORE:
            return 1
        return max(
            2, min(2 * num_cores, num_cores * _CACHED_VALUES_PER_CORE // num_values)
        )

    @contextmanager
    def cached_labelled(self) -> Iterator[DataFrame]:
        """Cache the labelled vectors for the duration of the context; nested contexts share one copy."""
        if self._labelled.is_cached:
            yield self._labelled
            return
        try:
            with tuned(self.features.sparkSession, WIDE_TABLE_SETTINGS):
                yield self._labelled.persist()
        finally:
            self._labelled.unpersist()

    def subset(self, names: Sequence[str]) -> "TrainingSet":
        """Return a training set restricted to the named predictors; the others are never read."""
        return replace(self, predictors=self.predictors.subset(names))

    @property
    def _tasks(self) -> int:
        return math.ceil(self.size / _ROWS_PER_TASK)

    @cached_property
    def _labelled(self) -> DataFrame:
        # The estimator samples rows by position, so deterministic partitioning and ordering make fits reproducible.
        labelled_df, _ = split_by_label(self.vectors, TARGET)
        return labelled_df.repartition(self._tasks, APPLICANT_ID).sortWithinPartitions(
            APPLICANT_ID
        )
