"""The road-closure classifier: gradient-boosted trees over imputed, one-hot encoded features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from kerbline.functions.expressions import double, quoted, text
from kerbline.operators import encoding
from kerbline.operators.features import SEED, FillValues, fill_literal
from kerbline.operators.leaf_tables import closure_probability
from kerbline.operators.ordering import rank_rows
from kerbline.operators.oversampling import MinorityClass, generate_synthetic_samples
from kerbline.operators.training_data import TrainingData
from kerbline.schema import require_columns
from kerbline.sources.scratch import materialize

# Each tree level is a Spark job, so the partition count scales with sqrt(rows * features) unless memory requires more.
_MAX_SINGLE_PARTITION_CELLS = 1_000_000
_MAX_CELLS = 50_000_000
# All trees trained since the last checkpoint are serialized with every task.
_TREES_PER_CHECKPOINT = 3


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters and sampling options for training.

    By default class imbalance is corrected twice, by oversampling and by class weighting, so the model overpredicts
    closures: its probabilities rank events well but are not calibrated.

    The trees are trained on a stratified sample of at most ``max_fit_rows`` rows, drawn before oversampling. Boosting
    makes thousands of passes over the sample, so this bounds training cost and feature dimensionality regardless of
    the amount of history. Every category in the sample is available for splits. The fill values, class weight and
    encoded feature list are computed from the full training set.
    """

    trees: int = 500
    depth: int = 8
    learning_rate: float = 0.05
    row_share: float = 0.8
    column_share: float = 0.8
    max_fit_rows: int = 5_000
    oversample: bool = True
    weight_closures: bool = True
    seed: int = SEED


DEFAULT_TRAINING_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class ClosureModel:
    """A fitted model, with its fill values and the importance of every encoded feature.

    The pipeline has only built-in stages, so any Spark application can load it without this library.
    """

    pipeline: PipelineModel
    fills: FillValues
    encoded_features: DataFrame

    def score(self, events_df: DataFrame) -> DataFrame:
        """Append the closure ``probability``, imputing nulls with the fill values and ignoring unseen categories."""
        require_columns(events_df, self.fills, "scoring")
        passthrough_cols = [
            quoted(name) for name in events_df.columns if name != "probability"
        ]
        return events_df.select(
            *passthrough_cols, self._probability.alias("probability")
        )

    @cached_property
    def _probability(self) -> Column:
        return closure_probability(
            self.pipeline.stages[-1], encoding.slot_names(self.pipeline), self.fills
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        fill_exprs = ", ".join(
            f"{fill_literal(name, self.fills)} AS {name}" for name in self.fills
        )
        self.pipeline.save(f"{path}/pipeline")
        self.encoded_features.write.parquet(f"{path}/encoded_features")
        self.encoded_features.sparkSession.sql(f"SELECT {fill_exprs}").write.parquet(
            f"{path}/fill_values"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClosureModel:
        """Load a model written by ``save``."""
        fill_values = spark.read.parquet(f"{path}/fill_values").first().asDict()
        return cls(
            PipelineModel.load(f"{path}/pipeline"),
            fill_values,
            spark.read.parquet(f"{path}/encoded_features"),
        )


def rank_feature_importance(
    features_df: DataFrame, limit: int | None = None
) -> DataFrame:
    """Rank encoded features by their share of total split gain, keeping only the top ``limit`` if given."""
    return rank_rows(
        features_df.select("feature", "importance"),
        [desc("importance"), "feature"],
        limit,
    )


def fit(
    data: TrainingData, settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS
) -> ClosureModel:
    """Fit a model. The result is deterministic for the same rows and settings, regardless of input partitioning."""
    return fit_variants(data, [settings])[0]


def fit_variants(
    data: TrainingData, variants: Sequence[TrainingSettings]
) -> list[ClosureModel]:
    """Fit several model variants concurrently on shared feature vectors.

    All variants must have the same ``max_fit_rows`` and ``seed``. Boosting is a long sequence of short jobs, so a
    single fit leaves most cores idle.
    """
    data.require_both_classes()
    [(max_fit_rows, seed)] = {
        (settings.max_fit_rows, settings.seed) for settings in variants
    }
    sample_df, num_negatives, num_positives = data.stratified_sample(max_fit_rows)
    encoder, feature_names = encoding.build_encoder(
        data.fills, encoding.collect_indicators(sample_df)
    )
    train_df = sample_df.selectExpr("row_key", "label", "true AS is_real", *data.fills)
    num_rows = num_negatives + num_positives
    if any(settings.oversample for settings in variants):
        synthetic_df = generate_synthetic_samples(
            MinorityClass.of(sample_df, num_negatives, num_positives), seed
        )
        train_df = train_df.union(
            synthetic_df.selectExpr(
                "xxhash64(sample_no)",
                "label",
                "false",
                *encoding.bin_features(data.fills),
            )
        )
        num_rows = 2 * max(num_negatives, num_positives)
    # MLlib samples rows by position within a partition, so partition and sort by row content for reproducibility.
    num_cells = num_rows * len(feature_names)
    num_partitions = math.ceil(
        max(math.sqrt(num_cells / _MAX_SINGLE_PARTITION_CELLS), num_cells / _MAX_CELLS)
    )
    partitioned_df = train_df.repartition(
        num_partitions, "row_key"
    ).sortWithinPartitions(*train_df.columns)
    encoded_df = encoder.transform(partitioned_df).select(
        "label", "is_real", encoding.FEATURES_COLUMN
    )
    # Drop the feature name metadata: training doesn't need it, and it would be sent with every task at each tree level.
    vectors_df = materialize(encoded_df.withMetadata(encoding.FEATURES_COLUMN, {}))

    @inheritable_thread_target(sample_df.sparkSession)
    def fit_variant(settings: TrainingSettings) -> ClosureModel:
        weight = expr(
            f"IF(label = 1, {double(data.positive_weight if settings.weight_closures else 1)}, 1D)"
        )
        variant_df = vectors_df if settings.oversample else vectors_df.filter("is_real")
        return _assemble_model(
            data,
            encoder,
            feature_names,
            _fit_gbt_classifier(variant_df.withColumn("weight", weight), settings),
        )

    with ThreadPoolExecutor(len(variants)) as pool:
        return list(pool.map(fit_variant, variants))


def _fit_gbt_classifier(
    vectors_df: DataFrame, settings: TrainingSettings
) -> GBTClassificationModel:
    classifier = GBTClassifier(
        featuresCol=encoding.FEATURES_COLUMN,
        weightCol="weight",
        predictionCol="_prediction",
        lossType="logistic",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.column_share)),
        checkpointInterval=_TREES_PER_CHECKPOINT,
        seed=settings.seed,
    )
    return (
        classifier.setRawPredictionCol("_margins")
        .setProbabilityCol("_class_probabilities")
        .fit(vectors_df)
    )


def _assemble_model(
    data: TrainingData,
    encoder: PipelineModel,
    feature_names: Sequence[str],
    gbt_model: GBTClassificationModel,
) -> ClosureModel:
    values_sql = ", ".join(
        f"({text(name)}, {double(gain)})"
        for name, gain in zip(feature_names, gbt_model.featureImportances)
    )
    importance_df = data.vocabulary.sparkSession.sql(
        f"SELECT * FROM VALUES {values_sql} AS gains(feature, importance)"
    )
    features_df = data.vocabulary.join(importance_df, "feature", "left").fillna(
        {"importance": 0.0}
    )
    return ClosureModel(
        PipelineModel([*encoder.stages, gbt_model]), data.fills, features_df
    )
