"""The forecaster (a fitted feature pipeline plus boosted trees) and the training set used to fit it."""

import posixpath
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from math import ceil

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.exceptions import InputError
from tillcast.functions.errors import rmspe, mean_baseline_rmspe
from tillcast.functions.flags import unpack_flags, pack_flags
from tillcast.layouts import ENRICHED_STORES_LAYOUT, LABEL_COLUMN, STORE_DAY_KEY
from tillcast.models import packed
from tillcast.models.boosting import BoostingSettings
from tillcast.models.ensembles import with_predicted_sales
from tillcast.models.evaluation import RmspeEvaluator
from tillcast.models.histograms import N_CODES
from tillcast.models.scoring import BatchScorer
from tillcast.models.stages import fit_candidates, fit_trees
from tillcast.operators.cleaning import clean_days
from tillcast.operators.columns import (
    align_columns,
    deduplicate_names,
    existing_columns,
)
from tillcast.operators.splits import (
    VALID_SHARE,
    is_train,
    is_valid,
    with_train_valid_split,
)
from tillcast.plans.encoding import INDICATOR_CODES, ONE_HOT
from tillcast.plans.features import FeaturePlan, FittedFeatures
from tillcast.plans.matrix import FeatureMatrix
from tillcast.session import DEFAULT_PARALLELISM
from tillcast.sources import files
from tillcast.sources.csv_tables import read_csv
from tillcast.sources.scratch import (
    Workspace,
    checkpointed,
    materialize_and_clean_shuffles,
    new_temp_folder,
)
from tillcast.sources.versions import Versions

# Each task sends a histogram for every active tree node, so small inputs train faster with fewer tasks.
MIN_ROWS_PER_TASK = 15_000
REPARTITION_ROWS_PER_CORE = 60_000


@dataclass(frozen=True)
class Forecaster:
    """All state needed for scoring. `folder` holds the fitted features and, once saved, the trees."""

    folder: str
    features: FittedFeatures
    matrix: FeatureMatrix
    ensemble: GBTRegressionModel
    settings: BoostingSettings
    mean_sales: float
    is_saved: bool = False

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forecaster":
        metadata = files.read_json(spark, f"{folder}/forecaster.json")
        return cls(
            folder=folder,
            features=FittedFeatures.load(spark, folder),
            matrix=FeatureMatrix.load(spark, folder),
            ensemble=GBTRegressionModel.load(f"{folder}/trees"),
            settings=BoostingSettings(**metadata["settings"]),
            mean_sales=metadata["mean_sales"],
            is_saved=True,
        )

    @property
    def trees_path(self) -> str:
        return f"{self.folder}/trees"

    def save(self) -> "Forecaster":
        """Save the trees and their settings, including the target scale, alongside the features in `folder`."""
        self.ensemble.save(self.trees_path)
        metadata = {"settings": asdict(self.settings), "mean_sales": self.mean_sales}
        files.write_json(
            self.features.stores.sparkSession,
            f"{self.folder}/forecaster.json",
            metadata,
        )
        return replace(self, is_saved=True)

    def predict(self, days_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the `keep` columns, store, date, actual sales if present, and `predicted_sales` in original units."""
        df = self.inputs_of(days_df, keep)
        if self.scores_batches and packed.INPUTS not in map(str.lower, df.columns):
            masks = pack_flags(
                F.col(ONE_HOT), sum(self.features.encoding.widths.values())
            )
            scored_df = self.score_batches(
                df.withColumn(packed.INPUTS, self.matrix.struct(masks))
            )
        else:
            scored_df = self.score(df)
        return align_columns(
            scored_df,
            existing_columns(
                [*keep, *STORE_DAY_KEY, LABEL_COLUMN, "predicted_sales"],
                scored_df.columns,
            ),
        )

    def inputs_of(self, days_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Build the feature table with its `features` vector. Input columns the model does not use are optional."""
        used = {
            *self.matrix.means,
            *self.features.encoding.plan.columns,
            *STORE_DAY_KEY,
        }
        unused = [name for name in self.features.day_inputs if name not in used]
        return self.matrix.assemble(
            self.features.transform(days_df, keep, optional=unused, with_codes=True)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted_sales` to a DataFrame that has a `features` vector column."""
        return with_predicted_sales(df, self.ensemble, self.settings.scale)

    @property
    def scores_batches(self) -> bool:
        """Whether to prefer `score_batches`. A large history implies enough rows to amortize its setup cost."""
        is_large = self.features.n_rows >= packed.LEAST_PACKED_ROWS
        return is_large and not self.matrix.is_sparse and self.settings.bins <= N_CODES

    def score_batches(self, df: DataFrame) -> DataFrame:
        """Add the same `predicted_sales` as `score`, using the `inputs` column without assembling vectors."""
        return df.withColumn(
            "predicted_sales", self.settings.scale.to_sales(self._scorer.prediction(df))
        )

    @cached_property
    def _scorer(self) -> BatchScorer:
        spark = self.features.stores.sparkSession
        if self.is_saved:
            return BatchScorer.read(spark, self.ensemble, self.trees_path)
        with Workspace(spark):
            self.ensemble.save(path := new_temp_folder(spark, "ensemble"))
            return BatchScorer.read(spark, self.ensemble, path)

    def errors(self) -> list[Column]:
        """Return aggregates over scored rows: row count, RMSPE of the training-mean baseline, and model RMSPE."""
        return [
            F.count("*").alias("n_scored"),
            rmspe(F.lit(self.mean_sales), F.col(LABEL_COLUMN)).alias("constant_rmspe"),
            rmspe(F.col("predicted_sales"), F.col(LABEL_COLUMN)).alias("rmspe"),
        ]


@dataclass(frozen=True)
class TrainingSet:
    """Training data (`sales_amount`, `side` and `features`) and the fitted feature state that produced it.

    `constant_rmspe` is the RMSPE of always predicting `mean_sales`, the baseline any model should beat.
    """

    folder: str
    features: FittedFeatures
    matrix: FeatureMatrix
    rows: DataFrame
    n_valid: int
    mean_sales: float
    constant_rmspe: float

    @classmethod
    def build(
        cls,
        history_df: DataFrame,
        stores_df: DataFrame,
        folder: str,
        plan: FeaturePlan = FeaturePlan(),
        valid_share: float = VALID_SHARE,
    ) -> "TrainingSet":
        """Fit the feature plan, save its state in `folder`, and materialize the rows for repeated passes.

        The history is scanned twice: once for statistics and once for the training rows. A large history is shuffled
        only for the train/validation split.
        """
        days_df = clean_days(history_df)
        split_df = (
            with_train_valid_split(days_df, valid_share)
            if valid_share
            else days_df.withColumn("side", F.lit("train"))
        )
        # Only target encoding reads labels, so it is the only step that needs the train/validation split.
        features = plan.fit(
            split_df if plan.encoding.target else days_df, stores_df, folder
        )
        df = features.transform(split_df, keep=["side"], with_codes=True)
        df = df.drop(ONE_HOT) if INDICATOR_CODES in df.columns else df
        if is_large := features.n_rows >= packed.LEAST_PACKED_ROWS:
            df, masks = _materialize_training_columns(df, features)
        else:
            df = _repartition_and_checkpoint(df, features.n_rows, bool(valid_share))
            masks = []
        matrix = FeatureMatrix.fit(df, features.layout, folder)
        struct_columns = (
            [matrix.struct(masks).alias(packed.INPUTS)]
            if is_large and not matrix.is_sparse
            else []
        )
        training_df = matrix.assemble(df).select(
            LABEL_COLUMN, "side", "features", *struct_columns
        )

        n_train, n_valid, mean_sales, constant_rmspe = training_df.agg(
            F.count_if(is_train()),
            F.count_if(is_valid()),
            F.avg(LABEL_COLUMN),
            mean_baseline_rmspe(F.col(LABEL_COLUMN)),
        ).first()
        if not n_train:
            raise InputError(
                "the history has no selling day of a known store to train on"
            )
        return cls(
            folder, features, matrix, training_df, n_valid, mean_sales, constant_rmspe
        )

    def fit(self, settings: BoostingSettings) -> Forecaster:
        return self.forecaster(fit_trees(self.rows, settings), settings)

    def fit_each(self, candidates: Sequence[BoostingSettings]) -> list[Forecaster]:
        return list(
            map(self.forecaster, fit_candidates(self.rows, candidates), candidates)
        )

    def forecaster(
        self, ensemble: GBTRegressionModel, settings: BoostingSettings
    ) -> Forecaster:
        return Forecaster(
            self.folder, self.features, self.matrix, ensemble, settings, self.mean_sales
        )

    def valid_rmspe(self, forecaster: Forecaster) -> float | None:
        """Return the RMSPE on the validation set, or None if it is empty."""
        if not self.n_valid:
            return None
        use_batch_scoring = (
            forecaster.scores_batches and packed.INPUTS in self.rows.columns
        )
        score = forecaster.score_batches if use_batch_scoring else forecaster.score
        return RmspeEvaluator().evaluate(score(self.rows.filter(is_valid())))


def max_concurrent_trainings(history_df: DataFrame) -> int:
    """Return how many training sets to build at once. Each copies the history to disk, so large ones run serially."""
    return 1 if history_df.count() >= packed.LEAST_PACKED_ROWS else DEFAULT_PARALLELISM


def _materialize_training_columns(
    df: DataFrame, features: FittedFeatures
) -> tuple[DataFrame, list[Column]]:
    """Write a large dataset's training columns to a scratch table, and return it with its one-hot bitmask columns."""
    df = align_columns(
        df,
        existing_columns(
            [LABEL_COLUMN, "side", *features.columns, INDICATOR_CODES], df.columns
        ),
    )
    if ONE_HOT not in df.columns:
        return materialize_and_clean_shuffles(df, "training-rows"), []
    n_flags = sum(features.encoding.widths.values())
    masks = pack_flags(F.col(ONE_HOT), n_flags)
    names = deduplicate_names(
        [f"_mask{i}" for i in range(len(masks))], taken=df.columns
    )
    packed_df = materialize_and_clean_shuffles(
        df.withColumns(dict(zip(names, masks))).drop(ONE_HOT), "training-rows"
    )
    return packed_df.withColumn(ONE_HOT, unpack_flags(names, n_flags)), list(
        map(F.col, names)
    )


def _repartition_and_checkpoint(
    df: DataFrame, n_rows: int, is_split: bool
) -> DataFrame:
    """Checkpoint a small dataset in evenly sized partitions, which MLlib uses as is."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(2, min(n_cores, ceil(n_rows / MIN_ROWS_PER_TASK)))
    # The split's shuffle already distributes the rows, unless there are so few that AQE coalesces the partitions.
    is_distributed = is_split and n_rows >= REPARTITION_ROWS_PER_CORE * n_cores
    return checkpointed(
        df.coalesce(n_partitions) if is_distributed else df.repartition(n_partitions)
    )


def forecaster_versions(spark: SparkSession, model_dir: str) -> Versions:
    """Return the forecaster versions published in `model_dir`. The latest is the serving version."""
    return Versions(spark, f"{model_dir}/forecaster")


def store_updates(spark: SparkSession, model_dir: str) -> Versions:
    """Return the versions of the enriched store table (CSV) published for the serving forecaster since training."""
    return Versions(
        spark, f"{forecaster_versions(spark, model_dir).current()}/updated_stores"
    )


def load_forecaster(
    spark: SparkSession, model_dir: str, as_trained: bool = False
) -> Forecaster:
    """Load the serving forecaster with the latest enriched stores, or the training-time stores if `as_trained`."""
    version_dir = forecaster_versions(spark, model_dir).current()
    forecaster = Forecaster.load(
        spark, get_promoted_folder(spark, version_dir) or version_dir
    )
    stores_path = None if as_trained else store_updates(spark, model_dir).latest()
    if stores_path is None:
        return forecaster
    return replace(
        forecaster,
        features=forecaster.features.with_stores(
            read_csv(spark, stores_path, ENRICHED_STORES_LAYOUT)
        ),
    )


def promote(spark: SparkSession, forecaster: Forecaster, model_dir: str) -> None:
    """Atomically promote a forecaster saved elsewhere in `model_dir` to be the serving version."""
    relative_path = posixpath.relpath(
        *[files.qualify_path(spark, path) for path in (forecaster.folder, model_dir)]
    )
    with forecaster_versions(spark, model_dir).publish() as folder:
        files.write_json(spark, f"{folder}/promoted.json", {"folder": relative_path})


def get_promoted_folder(spark: SparkSession, version_dir: str) -> str | None:
    """Return the forecaster folder a version points to, or None if it was not published by `promote`."""
    if not files.exists(spark, f"{version_dir}/promoted.json"):
        return None
    model_dir = version_dir.rsplit("/", 2)[0]
    return f"{model_dir}/{files.read_json(spark, f'{version_dir}/promoted.json')['folder']}"
