"""Tests that lookup-table scoring matches the probabilities of the MLlib pipeline saved with the model."""

import random
import re
from unittest import mock

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array

from kerbline.operators import encoding
from kerbline.operators.model import ClosureModel
from tests.support import make_df, collect_tuples

COLUMNS = "label int, zone string, junction string, hour int, latitude double"
FILL_VALUES = {"zone": "", "junction": None, "hour": 11.5, "latitude": None}


def make_random_events(count):
    """Generate synthetic events. Labels are random so that the fitted trees have many nodes."""
    rng = random.Random(1)
    choices = (
        [0, 1],
        ["", "Éclat", "O'Neil", None],
        [None, *"ABCDEFGH"],
        [None, *range(24)],
        [None, *range(40)],
    )
    rows = ([rng.choice(values) for values in choices] for _ in range(count))
    return [(*row[:-1], None if row[-1] is None else row[-1] / 7) for row in rows]


def fit_model(events_df, fill_values, depth):
    indicators = (
        [] if "zone" not in fill_values else encoding.collect_indicators(events_df)
    )
    encoder, _ = encoding.build_encoder(fill_values, indicators)
    classifier = GBTClassifier(
        featuresCol=encoding.FEATURES_COLUMN, maxIter=3, maxDepth=depth, seed=1
    )
    gbt_model = classifier.setProbabilityCol("chances").fit(
        encoder.transform(events_df).coalesce(1)
    )
    return ClosureModel(PipelineModel([*encoder.stages, gbt_model]), fill_values, None)


@pytest.mark.parametrize(
    ("names", "depth"),
    [
        (list(FILL_VALUES), 12),
        (["zone", "junction"], 4),
        (["hour", "latitude"], 4),
        (list(FILL_VALUES), 0),
    ],
)
def test_scores_match_pipeline_without_calling_gbt_transform(spark, names, depth):
    rows = make_random_events(8_000)
    model = fit_model(
        make_df(spark, COLUMNS, rows),
        {name: FILL_VALUES[name] for name in names},
        depth,
    )
    gbt_model = model.pipeline.stages[-1]
    assert depth < 12 or gbt_model.trees[0].numNodes > 2 * 64
    thresholds = set(map(float, re.findall(r"<= (\S+)\)", gbt_model.toDebugString)))
    rows += [
        (0, "Unseen", "Éclat", 99, value)
        for value in [*thresholds, float("inf"), float("-inf")]
    ]
    with mock.patch.object(
        GBTClassificationModel, "transform", side_effect=AssertionError
    ):
        scored_df = model.score(make_df(spark, COLUMNS, rows).coalesce(1))
    pairs = collect_tuples(
        model.pipeline.transform(scored_df).select(
            "probability", vector_to_array("chances")[1].alias("walked")
        )
    )
    assert len(pairs) == len(rows) and all(
        abs(actual - expected) < 1e-14 for actual, expected in pairs
    )
