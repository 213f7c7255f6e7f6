"""Encode real and synthetic events as sparse feature vectors for the tree model."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from kerbline.functions.expressions import text
from kerbline.operators.features import (
    FillValues,
    count_categories,
    filled,
    indicator_name_expr,
    numeric_feature_name,
)
from kerbline.schema import NUMERIC_FEATURES, TEXT_FEATURES

FEATURES_COLUMN = "_features"


def collect_indicators(df: DataFrame) -> list[str]:
    """Collect the sorted indicator names of all categories. The input must be imputed and bounded in size."""
    names_df = count_categories(df).selectExpr(
        indicator_name_expr("column_name", "value")
    )
    return sorted(name for (name,) in names_df.collect())


def bin_features(features: Iterable[str]) -> list[str]:
    """Return expressions for a synthetic sample's features, with categories binned for the tree model.

    Interpolation splits a one-hot value between the two parents' indicators. Real events only have 0 or 1 there, so
    the trees need just one split per indicator, at 0.5. At that threshold the sample takes its nearer parent's category.
    """
    return [
        (
            f"IF(fraction < 0.5, base.{name}, neighbour.{name})"
            if name in TEXT_FEATURES
            else f"base.{name} + fraction * (neighbour.{name} - base.{name})"
        )
        for name in features
    ]


def model_input(name: str, fills: FillValues) -> str:
    """Return an expression for an imputed feature's model input: an indicator name or a numeric value."""
    imputed_expr = filled(name, fills)
    return (
        indicator_name_expr(text(name), imputed_expr)
        if name in TEXT_FEATURES
        else f"coalesce({imputed_expr}, 0D)"
    )


def slot_names(pipeline: PipelineModel) -> list[str]:
    """Return the feature name for each vector slot of a pipeline that starts with the ``build_encoder`` stages."""
    stages = {type(stage): stage for stage in pipeline.stages}
    input_columns = stages[VectorAssembler].getInputCols()
    return (
        [*stages[CountVectorizerModel].vocabulary, *input_columns[1:]]
        if CountVectorizerModel in stages
        else input_columns
    )


def build_encoder(
    fills: FillValues, indicators: Sequence[str]
) -> tuple[PipelineModel, list[str]]:
    """Return a pipeline that imputes nulls and adds ``FEATURES_COLUMN``, and the feature name for each vector slot."""
    category_exprs = ", ".join(
        model_input(name, fills) for name in fills if name in TEXT_FEATURES
    )
    numeric_exprs = {
        numeric_feature_name(name): model_input(name, fills)
        for name in fills
        if name in NUMERIC_FEATURES
    }
    if not indicators and not numeric_exprs:
        raise ValueError("No feature has any value to learn from.")
    select_exprs = [
        f"array_compact(CAST(array({category_exprs}) AS ARRAY<STRING>)) AS _categories",
        *(f"{expr} AS {name}" for name, expr in numeric_exprs.items()),
    ]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__")
    ]
    input_columns = list(numeric_exprs)
    if indicators:
        stages.append(
            CountVectorizerModel.from_vocabulary(
                list(indicators), "_categories", "_indicators", binary=True
            )
        )
        input_columns.insert(0, "_indicators")
    return PipelineModel(
        [*stages, VectorAssembler(inputCols=input_columns, outputCol=FEATURES_COLUMN)]
    ), [*indicators, *numeric_exprs]
