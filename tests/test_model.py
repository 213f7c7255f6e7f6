"""Tests for the closure model and its jobs. The properties hold for any number of trees, so the tests train only a few."""

from collections import Counter
from dataclasses import asdict, replace
from statistics import mean
from unittest import mock

import pyarrow.csv
import pytest
from pyspark.ml.classification import GBTClassifier

from kerbline.operators import encoding, features
from kerbline.operators.model import (
    DEFAULT_TRAINING_SETTINGS,
    ClosureModel,
    TrainingSettings,
    fit,
)
from kerbline.operators.training_data import MissingClassError, TrainingData
from kerbline.plans import saved, scoring, staffing, streams, training
from kerbline.plans.features import stratified_split
from kerbline.plans.features_sql import CLASS_BALANCE, TRAINING_FEATURES, VOCABULARY
from kerbline.plans.profile_sql import MEAN_LOCATION
from kerbline.plans.revisions_sql import MERGED_EVENTS
from kerbline.plans.streams_sql import RISK_BY_LEVEL
from kerbline.schema import FEATURES, LABEL, TABLES
from kerbline.sources.tables import read_table
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_rows,
    read_csv_rows,
    event,
    make_df,
    read_input,
    records,
    run_sql,
    collect_tuples,
    write_input,
)

SMALL_MODEL_SETTINGS = TrainingSettings(trees=3, depth=4)
LARGER_MODEL_SETTINGS = TrainingSettings(trees=15)


def load_training_rows(spark, input_dir):
    return features.build_training_rows(
        features.prepare_model_history(read_table(spark, input_dir, "road_events"))
    )


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def summary(spark, medium_tables, out):
    return records(
        training.train_closure_model(
            spark, medium_tables, str(out), LARGER_MODEL_SETTINGS
        )
    )[0]


@pytest.fixture(scope="module")
def trained(summary, medium_tables, out):
    """Return the input and output directories of a completed training run."""
    return medium_tables, str(out)


def test_default_training_settings():
    expected = {
        "trees": 500,
        "depth": 8,
        "learning_rate": 0.05,
        "row_share": 0.8,
        "column_share": 0.8,
        "seed": 42,
    }
    assert {**expected, "oversample": True, "weight_closures": True}.items() <= asdict(
        DEFAULT_TRAINING_SETTINGS
    ).items()


def test_holdout_matches_test_split_and_summary_metrics(
    spark, medium_tables, trained, summary
):
    holdout = records(training.holdout_predictions(spark, *trained))
    test_df = (
        stratified_split(spark, medium_tables).filter("split = 'test'").drop("split")
    )
    assert_rows(test_df, [(row["id"], row["label"]) for row in holdout])
    [train_balance] = run_sql(
        medium_tables, f"{CLASS_BALANCE} WHERE split = 'train'"
    ).to_pylist()
    confusion = Counter((row["label"], row["predicted_label"]) for row in holdout)
    assert summary == {
        "train_rows": train_balance["negatives"] + train_balance["positives"],
        "test_rows": len(holdout),
        "positive_weight": train_balance["ratio"],
        "true_negatives": confusion[0, 0],
        "false_positives": confusion[0, 1],
        "false_negatives": confusion[1, 0],
        "true_positives": confusion[1, 1],
        "accuracy": round((confusion[0, 0] + confusion[1, 1]) / len(holdout), 4),
        "roc_auc": round(brute_force.roc_auc(holdout), 4),
    }
    assert summary["roc_auc"] >= 0.78

    report = {
        row["row_name"]: row
        for row in records(training.holdout_classification_report(spark, *trained))
    }
    assert report["1"]["recall"] == confusion[1, 1] / (
        confusion[1, 1] + confusion[1, 0]
    )
    curve = sorted(
        collect_tuples(training.holdout_roc_curve(spark, *trained).select("fpr", "tpr"))
    )
    auc = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(curve, curve[1:]))
    assert auc == pytest.approx(brute_force.roc_auc(holdout))


def test_feature_importance_covers_vocabulary_and_ranks_cause_above_month(
    spark, medium_tables, trained, out
):
    ranking = collect_tuples(training.feature_importance(spark, *trained))
    assert [row[:2] for row in ranking] == sorted(
        (row[:2] for row in ranking), key=lambda row: (-row[1], row[0])
    )
    vocabulary = set(run_sql(medium_tables, VOCABULARY)["feature"].to_pylist())
    assert {name for name, *_ in ranking} <= vocabulary and len(ranking) > 0.9 * len(
        vocabulary
    )

    def sum_importance(prefix):
        return sum(
            importance for name, importance, _ in ranking if name.startswith(prefix)
        )

    assert sum_importance("") == pytest.approx(1) and sum_importance(
        "cat__event_cause_"
    ) > sum_importance("cat__month_")
    assert collect_tuples(training.top_features(spark, *trained)) == ranking[:20]
    assert (
        len(read_csv_rows(out / "feature_importance")),
        len(read_csv_rows(out / "top_features")),
    ) == (len(ranking), 20)


def test_scores_depend_only_on_features_and_are_higher_for_risky_causes(
    spark, medium_tables, trained
):
    scores = dict(
        collect_tuples(
            scoring.score_upcoming_events(spark, *trained).select(
                "upcoming_id", "probability"
            )
        )
    )
    upcoming = read_input(medium_tables, "upcoming_events")
    assert len(scores) == len(upcoming) and all(
        0 <= score <= 1 for score in scores.values()
    )
    score_by_features = {}
    for row in upcoming:
        score = scores[row["upcoming_id"]]
        assert (
            score_by_features.setdefault(tuple(row[name] for name in FEATURES), score)
            == score
        )
    base_rate_sql = f"(SELECT avg(label) FROM ({TRAINING_FEATURES}))"
    cause_risk_sql = (
        f"SELECT event_cause, avg(label) > {base_rate_sql} FROM ({TRAINING_FEATURES})"
    )
    is_risky = dict(
        row.values()
        for row in run_sql(medium_tables, f"{cause_risk_sql} GROUP BY 1").to_pylist()
    )
    high_risk_mean, low_risk_mean = (
        mean(
            scores[row["upcoming_id"]]
            for row in upcoming
            if is_risky.get(row["event_cause"]) is risk_flag
        )
        for risk_flag in (True, False)
    )
    assert high_risk_mean - low_risk_mean >= 0.1


def test_batch_and_streaming_recommendations_match_staffing_rule(
    spark, medium_tables, trained, out, tmp_path
):
    recommendations_df = scoring.recommend_upcoming_events(spark, *trained)
    rows = records(recommendations_df)
    upcoming = read_input(medium_tables, "upcoming_events")
    assert_rows(
        recommendations_df.select(*TABLES["upcoming_events"]),
        map(dict.values, upcoming),
    )
    assert len(read_csv_rows(out / "resource_recommendations")) == len(rows)
    assert_rows(
        streams.stream_score_upcoming_events(spark, *trained),
        collect_tuples(recommendations_df.drop(*FEATURES)),
    )

    requests = [
        {
            **row,
            "staffing_id": row["upcoming_id"],
            "closure_probability": row["probability"],
        }
        for row in rows
    ]
    write_input(tmp_path, "road_events", read_input(medium_tables, "road_events"))
    expected_df = staffing.recommend_resources(
        spark, write_input(tmp_path, "staffing_requests", requests)
    )
    assert_rows(
        recommendations_df.drop(*FEATURES, "probability"), collect_tuples(expected_df)
    )


def test_scoring_accepts_csv_input_and_rejects_missing_features(
    spark, medium_tables, trained, out, tmp_path
):
    upcoming = read_input(medium_tables, "upcoming_events")[:40]
    pyarrow.csv.write_csv(
        make_arrow_table(TABLES["upcoming_events"], upcoming),
        tmp_path / "upcoming_events.csv",
    )
    all_scores = collect_tuples(scoring.score_upcoming_events(spark, *trained))
    csv_ids = {row["upcoming_id"] for row in upcoming}
    csv_scores_df = scoring.score_upcoming_events(spark, str(tmp_path), str(out))
    assert_rows(csv_scores_df, [row for row in all_scores if row[0] in csv_ids])
    write_input(tmp_path, "upcoming_events", upcoming, without=["month"])
    with pytest.raises(ValueError, match="Missing columns for scoring: month"):
        scoring.recommend_upcoming_events(spark, str(tmp_path), str(out))


def test_impact_bands_derive_flags_and_impute_coordinates(
    spark, medium_tables, trained
):
    [mean_location] = run_sql(medium_tables, MEAN_LOCATION).to_pylist()
    bands_df = scoring.predict_impact_bands(spark, *trained)
    scores = dict(collect_tuples(bands_df.select("upcoming_id", "probability")))
    expected = [
        (
            row["upcoming_id"],
            *(
                fill_value if row[name] is None else row[name]
                for name, fill_value in mean_location.items()
            ),
            int(row["day_name"] in ("Saturday", "Sunday")),
            int(row["hour"] in (8, 9, 10, 17, 18, 19, 20)),
            score := scores[row["upcoming_id"]],
            f"{score * 100:.2f}%",
            ["LOW IMPACT", "HIGH IMPACT", "CRITICAL IMPACT"][
                (score >= 0.5) + (score >= 0.75)
            ],
        )
        for row in read_input(medium_tables, "upcoming_events")
    ]
    assert_rows(bands_df, expected)


def test_feedback_report_matches_saved_retraining_set(
    spark, medium_tables, trained, out
):
    with mock.patch.object(
        saved, "drop_repeats", wraps=saved.drop_repeats
    ) as dedup_spy:
        report_df = scoring.run_model_feedback(spark, *trained)
    assert dedup_spy.call_count == 1
    scored = [
        {
            **row,
            "all": "all",
            "label": int(row[LABEL] == "true"),
            "probability": float(row["predicted_probability"]),
        }
        for row in read_csv_rows(out / "retraining_set")
    ]
    assert {row["is_peak_hour"] for row in scored if row["hour"] == "7"} == {"0"}
    groups = [
        group
        for group in run_sql(medium_tables, RISK_BY_LEVEL).to_pylist()
        if group["labelled"]
    ]
    overall_group = {
        "level": "all",
        "name": "all",
        "labelled": run_sql(medium_tables, TRAINING_FEATURES).num_rows,
    }
    expected = []
    for group in [*groups, overall_group]:
        pairs = [
            (row["label"], row["probability"])
            for row in scored
            if row[group["level"]] == group["name"]
        ]
        rate, *means = (
            float(mean(values))
            for values in zip(*((y, p, (p >= 0.5) == y, abs(y - p)) for y, p in pairs))
        )
        roc_auc = brute_force.roc_auc(scored) if group is overall_group else None
        risk_score = round(rate * 100 * 100) / 100
        expected.append(
            (
                group["level"],
                group["name"],
                group["labelled"],
                rate,
                risk_score,
                *means,
                roc_auc,
            )
        )
    assert_rows(report_df, expected)
    row_counts = {
        "confusion_matrix": 4,
        "classification_report": 5,
        "riskiest_zones": 10,
        "riskiest_junctions": 10,
    }
    assert {name: len(read_csv_rows(out / name)) for name in row_counts} == row_counts


def test_fit_is_deterministic_and_model_round_trips(spark, small_tables, tmp_path):
    history_df = load_training_rows(spark, small_tables)
    upcoming_df = read_table(spark, small_tables, "upcoming_events")
    first, second = (
        fit(TrainingData(df), SMALL_MODEL_SETTINGS)
        for df in (history_df, history_df.repartition(5))
    )
    second.save(str(tmp_path))
    assert collect_tuples(
        ClosureModel.load(spark, str(tmp_path)).score(upcoming_df)
    ) == collect_tuples(first.score(upcoming_df))


def test_feature_name_metadata_is_not_serialized_into_training_tasks(
    spark, small_tables
):
    with mock.patch.object(
        GBTClassifier, "fit", autospec=True, side_effect=GBTClassifier.fit
    ) as fit_spy:
        fit(
            TrainingData(load_training_rows(spark, small_tables)),
            replace(SMALL_MODEL_SETTINGS, oversample=False),
        )
    _, vectors_df = fit_spy.call_args.args
    assert vectors_df.schema[encoding.FEATURES_COLUMN].metadata == {}


def test_all_categories_are_encoded_and_rare_risky_junction_has_importance(
    spark, medium_tables, tmp_path
):
    events = read_input(medium_tables, "road_events")
    rare_events = [
        {**row, "junction": "Rare Lane", LABEL: True}
        for row in events[:: len(events) // 20]
    ]
    data = TrainingData(
        load_training_rows(
            spark, write_input(tmp_path, "road_events", events + rare_events)
        )
    )
    model = fit(
        data,
        TrainingSettings(
            trees=8, max_fit_rows=20_000, oversample=False, weight_closures=False
        ),
    )
    importances = dict(
        collect_tuples(
            model.encoded_features.filter("value IS NOT NULL").select(
                "feature", "importance"
            )
        )
    )
    assert set(model.pipeline.stages[1].vocabulary) == set(importances)
    assert importances["cat__junction_Rare Lane"] > 0


def test_max_fit_rows_limits_training_sample_but_not_feature_list(spark, small_tables):
    data = TrainingData(load_training_rows(spark, small_tables))
    sample_df, negatives, positives = data.stratified_sample(100)
    assert Counter(row["label"] for row in records(sample_df)) == {
        0: negatives,
        1: 100 - negatives,
    }
    assert positives == round(100 / (1 + data.positive_weight))
    model = fit(data, replace(SMALL_MODEL_SETTINGS, max_fit_rows=100))
    assert model.pipeline.stages[1].vocabulary == encoding.collect_indicators(sample_df)
    assert (
        model.encoded_features.count()
        == data.vocabulary.count()
        > len(encoding.collect_indicators(sample_df)) + 5
    )


def test_training_uses_available_features_and_fits_on_train_split_only(spark, tmp_path):
    special_chars = "O'Neil \\ ${x} __THIS__"
    rows = [
        event(
            n,
            n % 4 == 0,
            event_cause="" if n % 4 == 0 else special_chars,
            junction=f"J{n}",
        )
        for n in range(60)
    ]
    input_dir = write_input(
        tmp_path,
        "road_events",
        rows,
        ["zone", "latitude", "longitude", "start_datetime"],
    )
    upcoming = [
        {"upcoming_id": n, "event_cause": cause}
        for n, cause in enumerate(["", special_chars, None])
    ]
    job_dirs = write_input(input_dir, "upcoming_events", upcoming), str(
        tmp_path / "out"
    )
    assert (
        training.train_closure_model(spark, *job_dirs, SMALL_MODEL_SETTINGS)
        .first()
        .roc_auc
        == 1
    )
    assert [
        row[3]
        for row in sorted(
            collect_tuples(scoring.score_upcoming_events(spark, *job_dirs))
        )
    ] == [1, 0, 0]
    train_ids = set(range(60)) - {
        row["id"] for row in records(training.holdout_predictions(spark, *job_dirs))
    }
    expected = [
        "cat__event_cause_",
        f"cat__event_cause_{special_chars}",
        *(f"cat__junction_J{n}" for n in train_ids),
    ]
    assert_rows(
        training.feature_importance(spark, *job_dirs).select("feature"), zip(expected)
    )


def test_training_raises_on_missing_label_class_or_features(spark, tmp_path):
    rows = [event(n, False, start_datetime="2024-01-05 08:00:00") for n in range(9)]
    with pytest.raises(ValueError, match="requires_road_closure"):
        training.train_closure_model(
            spark, write_input(tmp_path, "road_events", rows, ["requires_road_closure"])
        )
    with pytest.raises(MissingClassError, match="0 closures and 7 other events"):
        training.train_closure_model(spark, write_input(tmp_path, "road_events", rows))
    late_closure = event(9, True, start_datetime="2024-02-05 08:00:00")
    with pytest.raises(MissingClassError, match="0 closures and 9 other events"):
        training.backtest_latest_month(
            spark, write_input(tmp_path, "road_events", [*rows, late_closure])
        )
    with pytest.raises(ValueError, match="at least one of these columns"):
        TrainingData(make_df(spark, "label int", [(1,)]))


def test_retraining_uses_revised_history_and_keeps_previous_model(
    spark, medium_tables, tmp_path
):
    training.train_closure_model(
        spark,
        medium_tables,
        str(tmp_path),
        replace(SMALL_MODEL_SETTINGS, oversample=False),
    )
    [summary] = records(
        training.retrain_after_revisions(
            spark, medium_tables, str(tmp_path), LARGER_MODEL_SETTINGS
        )
    )
    labelled_count = run_sql(
        medium_tables, f"{MERGED_EVENTS} WHERE requires_road_closure IS NOT NULL"
    ).num_rows
    assert (
        summary["train_rows"] + summary["test_rows"] == labelled_count
        and summary["roc_auc"] >= 0.78
    )
    assert len(list(tmp_path.glob("closure_model/*/feature_importance"))) == 2


def test_backtest_predicts_exactly_the_latest_month(spark, medium_tables):
    predictions_df = training.backtest_latest_month(
        spark, medium_tables, LARGER_MODEL_SETTINGS
    )
    may_events = run_sql(
        medium_tables,
        f"SELECT id, label FROM ({TRAINING_FEATURES}) WHERE month = 'May'",
    )
    assert_rows(
        predictions_df.select("id", "label"), map(dict.values, may_events.to_pylist())
    )
    assert brute_force.roc_auc(records(predictions_df)) >= 0.78


def test_imbalance_treatments_trade_precision_for_recall(spark, medium_tables):
    rows = records(
        training.compare_imbalance_treatments(
            spark, medium_tables, LARGER_MODEL_SETTINGS
        )
    )
    baseline, *_, combined = rows = sorted(
        rows, key=lambda row: row["mean_probability"]
    )
    treatments = [(row["oversampled"], row["weighted"]) for row in rows]
    assert (len(set(treatments)), treatments[0], treatments[-1]) == (
        4,
        (False, False),
        (True, True),
    )
    assert len({(row["test_rows"], row["closure_rate"]) for row in rows}) == 1
    assert all(
        row["roc_auc"] >= 0.78 and row["closure_precision"] > row["closure_rate"]
        for row in rows
    )
    assert baseline["closure_precision"] > combined["closure_precision"]
    assert baseline["closure_recall"] < combined["closure_recall"]
