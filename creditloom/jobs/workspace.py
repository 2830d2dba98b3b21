"""The working directory where model jobs cache completed stages to avoid recomputation."""

import logging
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from creditloom import __version__
from creditloom.jobs.inputs import DEBUG_ROWS
from creditloom.model.cross_validation import CrossValidationResult, cross_validate
from creditloom.model.saved_model import DefaultModel
from creditloom.model.settings import NUM_FOLDS, TreeSettings
from creditloom.model.training_set import TrainingSet
from creditloom.operators.ordered import top_n_rows
from creditloom.plans.blocks import materialize_blocks
from creditloom.plans.matrix import (
    FeatureTable,
    build_matrix,
    load_matrix,
    get_stored_version,
)
from creditloom.session import map_concurrently
from creditloom.sources.schemas import INPUT_SCHEMAS
from creditloom.sources.tables import Export
from creditloom.storage import (
    StageCache,
    join_path,
    compute_cache_key,
    resolve_output_dir,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """The feature matrix of an ``export`` and the fold models fitted on it, all stored in ``folder``.

    Each stage is cached under a hash of its dependencies. A restarted job, or another job using
    the same folder, resumes from the completed stages; changed inputs or settings trigger
    recomputation. With ``debug``, only an extract of each input is used. Export columns outside
    the declared schema are also used as features.
    """

    export: Export
    folder: str
    debug: bool = False

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        prefix: str = "",
        debug: bool = False,
    ) -> "Workspace":
        """Open a workspace for the export in ``data_dir``, using ``output_dir`` or a new directory if it is None."""
        return cls(
            Export(spark, data_dir, prefix),
            resolve_output_dir(spark, output_dir, "run"),
            debug,
        )

    @property
    def model_folder(self) -> str:
        """The directory where :meth:`train_model` saves its model."""
        return join_path(self.folder, "model")

    @cached_property
    def matrix(self) -> FeatureTable:
        """The stored feature matrix, rebuilt first if it is missing, incomplete or stale."""
        if get_stored_version(self.export.spark, self.folder) == self._matrix_version:
            _log.info("reusing the feature matrix in %s", self.folder)
            return load_matrix(self.export.spark, self.folder)
        return self.rebuild_matrix()

    def rebuild_matrix(self) -> FeatureTable:
        """Build the matrix and overwrite any stored copy, reusing feature blocks whose inputs are unchanged."""
        inputs = dict(
            zip(
                INPUT_SCHEMAS,
                map_concurrently(self.export.spark, self._input, INPUT_SCHEMAS),
            )
        )
        return build_matrix(
            materialize_blocks(inputs, self._stages), self.folder, self._matrix_version
        )

    def training_set(
        self, settings: TreeSettings, folds: int = NUM_FOLDS, stratify: bool = False
    ) -> TrainingSet:
        """Split the matrix into reproducible folds.

        Undeclared string columns may be IDs, so their label codes are treated as numeric rather than categorical.
        """
        declared_columns = INPUT_SCHEMAS["application_train"].names
        categorical_columns = [
            name
            for name in self.matrix.encoding.categorical
            if name in declared_columns
        ]
        return TrainingSet.of(
            self.matrix.rows, categorical_columns, settings, folds, stratify
        )

    def train_model(self, settings: TreeSettings) -> tuple[TrainingSet, DefaultModel]:
        """Fit and save one model on all folds except the holdout; return the training set and the reloaded model."""
        training_set = self.training_set(settings)
        DefaultModel.train(
            training_set, self.matrix.encoding, settings, self.model_folder
        )
        return training_set, DefaultModel.load(self.export.spark, self.model_folder)

    def cross_validation(
        self,
        settings: TreeSettings,
        folds: int = NUM_FOLDS,
        stratify: bool = False,
        stop_early: bool = True,
    ) -> CrossValidationResult:
        """Run cross-validation, loading completed fold models and fitting the rest."""
        folder = self.models_folder(
            settings, folds=folds, stratify=stratify, stop_early=stop_early
        )
        return cross_validate(
            self.training_set(settings, folds, stratify), settings, folder, stop_early
        )

    def models_folder(self, settings: TreeSettings, **choices: Any) -> str:
        """Return the model cache directory, keyed by the matrix version, ``settings`` and ``choices``."""
        return join_path(
            self.folder,
            "fold_models",
            compute_cache_key(self._matrix_version, asdict(settings), choices),
        )

    @property
    def _matrix_version(self) -> str:
        return compute_cache_key(self._stages.versions)

    @cached_property
    def _stages(self) -> StageCache:
        versions = {
            name: [__version__, self.debug, self.export.version(name)]
            for name in INPUT_SCHEMAS
        }
        return StageCache(self.export.spark, join_path(self.folder, "stages"), versions)

    def _input(self, name: str) -> DataFrame:
        """Read an input table. CSV inputs are parsed once and cached as typed tables."""
        read_input = partial(self.export.read, name)
        df = (
            self._stages.table(f"typed_{name}", [name], read_input)
            if self.export.is_csv(name)
            else read_input()
        )
        if self.debug:
            return self._stages.table(
                f"extract_{name}",
                [name],
                lambda: top_n_rows(df, df.columns, DEBUG_ROWS),
            )
        return df
