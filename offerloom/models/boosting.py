"""Train gradient-boosted models as stages of an MLlib pipeline."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.models.binning import Binning
from offerloom.models.encoder import FEATURES_COL, feature_count, fit_encoder
from offerloom.models.ensembles import to_ensemble
from offerloom.models.growing import Booster, fit_boosted_trees
from offerloom.schema import ATTRIBUTES, FUNCTIONS, LABEL_COLUMNS, TARGETS, predicted
from offerloom.session import run_concurrently, materialize

# Boosting runs hundreds of short jobs, so partitions should be neither tiny nor too large to cache.
# Sampling is per partition, so these bounds also affect which rows a given seed selects.
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 250_000
_MOST_CELLS_PER_TASK = 32_000_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the eight models. The defaults are the production settings."""

    trees: int = 50
    step: float = 0.1
    row_share: float = 0.8
    min_node_rows: int = 5
    min_gain: float = 0.1
    bins: int = 32
    amount_depth: int = 6
    function_depth: int = 5
    seed: int = 42

    def estimator(self, target: str) -> Booster:
        """Build an unfitted regressor for an amount target or classifier for a function target."""
        common_params = {
            "featuresCol": FEATURES_COL,
            "labelCol": LABEL_COLUMNS[target],
            "predictionCol": predicted(target),
            "maxIter": self.trees,
            "stepSize": self.step,
            "subsamplingRate": self.row_share,
            "minInstancesPerNode": self.min_node_rows,
            "minInfoGain": self.min_gain,
            "maxBins": self.bins,
            "seed": self.seed,
        }
        if target not in FUNCTIONS:
            return GBTRegressor(
                lossType="squared", maxDepth=self.amount_depth, **common_params
            )
        classifier = GBTClassifier(
            lossType="logistic", maxDepth=self.function_depth, **common_params
        )
        classifier.setRawPredictionCol(f"raw_{target}")
        return classifier.setProbabilityCol(probability_column_name(target))


def probability_column_name(target: str) -> str:
    """Return the name of the vector column with a classifier's probabilities for labels 0 and 1."""
    return f"probabilities_{target}"


def task_count(rows: int, num_features: int, cores: int) -> int:
    """Return a task count that targets two tasks per core, subject to the task size limits."""
    target_tasks = min(2 * cores, math.ceil(rows / _MIN_ROWS_PER_TASK))
    min_tasks = max(
        rows / _MAX_ROWS_PER_TASK, rows * num_features / _MOST_CELLS_PER_TASK
    )
    return max(1, target_tasks, math.ceil(min_tasks))


class Trainer:
    """Train ``num_models`` models on imputed, labelled data with a shared encoder.

    The nine attributes and ``extra_cols`` are materialized once and reused by every fit. Numeric
    columns that had no values to impute from are filled with zero.
    """

    def __init__(
        self,
        rows: DataFrame,
        extra_cols: Sequence[str],
        settings: BoostingSettings,
        num_models: int,
    ) -> None:
        rows = rows.select(*ATTRIBUTES, *extra_cols).fillna(0)
        row_count = rows.count()
        cores = rows.sparkSession.sparkContext.defaultParallelism
        if not row_count:
            raise ValueError("there are no rows to train on")
        self.encoder = fit_encoder(rows, settings.min_node_rows)
        num_tasks = task_count(
            row_count, feature_count(self.encoder), cores // num_models
        )
        # Sampling depends on row position, so sort to keep the order deterministic when a task is
        # retried after an executor is lost.
        self.rows = materialize(
            rows.repartition(num_tasks).sortWithinPartitions(*rows.columns)
        )
        self._turn = Lock() if num_tasks > 2 * cores else nullcontext()
        self._encoding = Lock()
        self._bins = settings.bins

    def fit(
        self,
        booster: Booster,
        train_filter: Column | None = None,
        validation: Column | None = None,
    ) -> Model:
        """Fit one model; see ``fit_together``."""
        return self.fit_together([booster], train_filter, validation)[0]

    def fit_together(
        self,
        boosters: Sequence[Booster],
        train_filter: Column | None = None,
        validation: Column | None = None,
    ) -> list[Model]:
        """Fit ``boosters`` on the rows matching ``train_filter``.

        Rows matching ``validation``, if given, are held out for early stopping.

        The models share each pass over the data. Small fits run concurrently to keep the cluster
        busy between jobs. Fits that saturate the cluster run sequentially, so only one uses the
        cache at a time.
        """
        spark = self.rows.sparkSession
        validation_df = None
        train_df = self.rows if train_filter is None else self.rows.where(train_filter)
        if validation is not None:
            train_df = train_df.where(~validation)
            validation_df = self.encode(self.rows.where(validation))
        if train_df.isEmpty():
            raise ValueError("there are no rows to train on")
        binning = Binning(self.encoder, train_df, self._bins)
        with self._turn:
            fitted_trees = fit_boosted_trees(
                boosters, binning, self.encode(train_df), validation_df
            )
        loaders = [
            partial(to_ensemble, spark, *model, binning)
            for model in zip(boosters, fitted_trees)
        ]
        return run_concurrently(spark, loaders)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the feature vectors. Unlike MLlib's stages, this method is thread-safe."""
        with self._encoding:
            return self.encoder.transform(rows)


def fit_models(
    rows: DataFrame,
    targets: Sequence[str] = TARGETS,
    settings: BoostingSettings = BoostingSettings(),
) -> PipelineModel:
    """Fit the encoder and one model per target on imputed, labelled data."""
    trainer = Trainer(
        rows, [LABEL_COLUMNS[target] for target in targets], settings, len(targets)
    )
    ensembles = trainer.fit_together([settings.estimator(target) for target in targets])
    return PipelineModel([*trainer.encoder.stages, *ensembles])


def apply_stages(
    model: PipelineModel, rows: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each pipeline stage's UID and output DataFrame for model inspection."""
    for num_stages, stage in enumerate(model.stages, start=1):
        yield stage.uid, PipelineModel(model.stages[:num_stages]).transform(rows)
