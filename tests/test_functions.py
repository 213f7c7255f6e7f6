"""Edge-case tests for row-level SQL expressions."""

import datetime
import itertools
import math
import random

import pytest

from kerbline.functions import event_time, geodesy, impact, response, rounding
from kerbline.functions.expressions import double, quoted, text
from kerbline.functions.hashing import uniform_fraction, uniform_index, row_hash
from kerbline.functions.roles import infer_table_roles
from kerbline.session import temporary_settings
from tests import brute_force
from tests.support import make_df, collect_tuples


def evaluate(spark, schema, rows, *exprs):
    return collect_tuples(
        make_df(spark, schema, rows).selectExpr(
            *(f"{expr} AS c{n}" for n, expr in enumerate(exprs))
        )
    )


def test_literals_and_identifiers_handle_special_characters(spark):
    strings = [
        "",
        "O'Neil",
        'say "hi"',
        "a\\nb",
        "${spark.app.name}",
        "__THIS__",
        "Éclat → 🚧",
        "two\nlines",
        None,
    ]
    numbers = [1e-9, -0.1, 1.5e300, float("inf"), None]
    exprs = [*map(text, strings), *map(double, numbers), quoted("odd`name.x")]
    assert evaluate(spark, "odd`name.x int", [(7,)], *exprs) == [
        (*strings, *numbers, 7)
    ]


def test_rounding_matches_python_float_rounding(spark):
    ratios = sorted(
        {
            count / total
            for total in (8, 40, 200, 333, 1000, 20000)
            for count in range(0, total + 1)
        }
    )
    exprs = [
        *map(rounding.round_cents, ("x", "1 + x")),
        rounding.to_percent("x"),
        rounding.format_percent("x"),
    ]
    expected = [
        (round(x, 2), round(1 + x, 2), round(x * 100 * 100) / 100, f"{x * 100:.2f}%")
        for x in ratios
    ]
    assert evaluate(spark, "x double", [(x,) for x in ratios], *exprs) == expected


def test_large_numbers_have_no_thousands_separator(spark):
    assert evaluate(spark, "x double", [(7754.175,)], rounding.round_cents("x")) == [
        (round(7754.175, 2),)
    ]


TIMESTAMP_PARSE_CASES = {
    "2024-03-02 18:30:00": datetime.datetime(2024, 3, 2, 18, 30),
    "2024-03-02T18:30:00+04:30": datetime.datetime(2024, 3, 2, 18, 30),
    "2024-03-02 18:30:00.5-0800": datetime.datetime(2024, 3, 2, 18, 30, 0, 500000),
    "2024-02-29 23:59:59.999999999999Z": datetime.datetime(
        2024, 2, 29, 23, 59, 59, 999999
    ),
    "2024-03-10 02:30:00+00": datetime.datetime(2024, 3, 10, 2, 30),
    "1582-10-10 00:00:00": datetime.datetime(1582, 10, 10),
    **dict.fromkeys(
        [
            "2023-02-29 08:00:00",
            "2024-13-01 08:00:00",
            "0000-01-01 00:00:00",
            "2024-03-02 24:00:00",
        ]
    ),
    **dict.fromkeys(
        [
            "2024-03-02 18:30:60",
            "2024-03-02",
            "2024-03-02 18:30",
            "2024-3-2 18:30:00",
            "soon",
            "",
            None,
        ]
    ),
    **dict.fromkeys(
        [
            " 2024-03-02 18:30:00",
            "2024-03-02 18:30:00\n",
            "2024-03-02 18:30:00.",
            "2024-03-02 18:30:00+4",
        ]
    ),
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_parse_as_wall_clock_time_in_any_session_timezone(spark, zone):
    time_expr = event_time.parse_time("written")
    exprs = [time_expr, *event_time.calendar_columns(time_expr).values()]
    exprs += [event_time.year_month(time_expr), event_time.truncate_to_hour(time_expr)]
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = evaluate(
            spark, "written string", [(raw,) for raw in TIMESTAMP_PARSE_CASES], *exprs
        )
    assert actual == [
        (
            (
                t,
                t.hour,
                f"{t:%A}",
                f"{t:%B}",
                f"{t:%Y-%m}",
                datetime.datetime(*t.timetuple()[:4]),
            )
            if t
            else (None,) * 6
        )
        for t in TIMESTAMP_PARSE_CASES.values()
    ]


def test_7am_is_peak_hour_only_in_training(spark):
    hours = [(6,), (7,), (8,), (10,), (11,), (20,), (21,), (None,)]
    peaks = event_time.TRAINING_PEAK_HOURS, event_time.SCORING_PEAK_HOURS
    exprs = [event_time.peak_flag("h", peak) for peak in peaks]
    assert evaluate(spark, "h int", hours, *exprs) == [
        (0, 0),
        (1, 0),
        (1, 1),
        (1, 1),
        (0, 0),
        (1, 1),
        (0, 0),
        (0, 0),
    ]


def test_impact_score_uses_highest_priority_substring_match(spark):
    cases = {
        ("VIP rally", "Yes"): (10, "Critical"),
        ("structurally weak", None): (5, "Moderate"),
        ("Festival stage construction", "no"): (4, "Moderate"),
        ("vip_movement", "YES - one lane"): (8, "High"),
        ("construction", "true"): (2, "Low"),
        (None, None): (0, "Low"),
    }
    score_expr = impact.impact_score("cause", "road")
    actual = evaluate(
        spark,
        "cause string, road string",
        cases,
        score_expr,
        impact.impact_category(score_expr),
    )
    assert actual == [*cases.values()]


def test_levels_change_at_thresholds_and_are_null_for_invalid_probabilities(spark):
    cases = {
        0.29: ("LOW", "GREEN", "LOW IMPACT"),
        0.3: ("MODERATE", "YELLOW", "LOW IMPACT"),
        0.5: ("MODERATE", "YELLOW", "HIGH IMPACT"),
        0.6: ("HIGH", "ORANGE", "HIGH IMPACT"),
        0.75: ("HIGH", "ORANGE", "CRITICAL IMPACT"),
        0.8: ("CRITICAL", "RED", "CRITICAL IMPACT"),
        **dict.fromkeys([None, -1.0, 80.0, float("nan")], (None, None, None)),
    }
    probability_expr = response.valid_probability("p")
    exprs = [
        response.severity_label(probability_expr, scale)
        for scale in ("impact_level", "alert_level")
    ]
    exprs.append(response.impact_band(probability_expr))
    assert evaluate(spark, "p double", [(p,) for p in cases], *exprs) == [
        *cases.values()
    ]


def test_resource_multiplier_for_every_combination(spark):
    cases = list(
        itertools.product(
            ["HIGH", "Medium", " high", None],
            [1, 2],
            [1, None],
            ["Planned", "unplanned"],
        )
    )
    factors = [{"HIGH": 1.5, "Medium": 1.2}, {1: 1.2}, {1: 1.1}, {"Planned": 1.3}]
    expected = [
        (
            round(
                math.prod(factor.get(value, 1) for factor, value in zip(factors, case)),
                2,
            ),
        )
        for case in cases
    ]
    expr = response.resource_multiplier("a", "b", "c", "d")
    assert evaluate(spark, "a string, b int, c int, d string", cases, expr) == expected
    assert expected[cases.index(("HIGH", 2, 1, "Planned"))] == (2.15,)


def test_resource_counts_round_half_to_even_at_every_step(spark):
    cases = {
        (0.8037, 2.57, 1.09): (62, 31, 60, 30),
        (0.1, 1.0, 1.0): (4, 2, 25, 12),
        (0.125, 1.0, 1.0): (5, 2, 26, 13),
        (0.5, 1.2, 1.14): (19, 9, 45, 22),
        (1.0, 2.57, 1.14): (79, 38, 70, 35),
    }
    full_exprs = [
        response.resource_count(resource, "p", "m", "z")
        for resource in (response.POLICE, response.BARRICADES)
    ]
    quick_exprs = [response.quick_police("p"), response.quick_barricades("p")]
    assert evaluate(
        spark, "p double, m double, z double", cases, *full_exprs, *quick_exprs
    ) == [*cases.values()]


def test_delay_reduction_estimates_and_bounds(spark):
    full_cases = {
        (0.8037, 6.0): "29.15%",
        (0.1, 10.0): "5%",
        (0.125, 0.0): "5.0%",
        (0.5, 0.0): "20.0%",
        (0.5, None): None,
    }
    actual = evaluate(
        spark, "p double, km double", full_cases, response.delay_reduction("p", "km")
    )
    assert [value for (value,) in actual] == [*full_cases.values()]
    quick_cases = {
        (2.638, 3): "5.28%",
        (1.5, 2): "3.0%",
        (24.999, 9): "50%",
        (0.0, 1): "0%",
        (0.0, 2): "0.0%",
    }
    quick_cases[None, None] = None
    actual = evaluate(
        spark,
        "cost double, n int",
        quick_cases,
        response.quick_delay_reduction("cost", "n"),
    )
    assert [value for (value,) in actual] == [*quick_cases.values()]


def test_roles_use_last_matching_column_unless_overridden():
    columns = ["event_type", "event_cause", "zone", "start_time", "updated_by"]
    assert infer_table_roles(columns) == {
        "event": "event_cause",
        "zone": "zone",
        "time": "updated_by",
    }
    assert infer_table_roles(columns, {"time": " Start_Time"})["time"] == "start_time"
    with pytest.raises(ValueError, match="Unknown roles: weather"):
        infer_table_roles(columns, {"weather": "zone"})


def test_row_hash_distinguishes_null_positions(spark):
    rows = [("a", None), (None, "a"), ("", "a"), ("a", ""), (None, None)]
    assert len(
        set(evaluate(spark, "x string, y string", rows, row_hash(["x", "y"])))
    ) == len(rows)


def test_hash_sampling_is_uniform(spark):
    index_expr = uniform_index("id", 5, 42, "one")
    fraction_expr = uniform_fraction("id", 42, "other")
    samples_df = spark.range(50_000).selectExpr(
        f"{index_expr} AS pick", f"{fraction_expr} AS u"
    )
    stats = collect_tuples(
        samples_df.groupBy("pick")
        .agg({"*": "count", "u": "avg"})
        .select("pick", "count(1)", "avg(u)")
    )
    assert sorted(index for index, _, _ in stats) == [1, 2, 3, 4, 5]
    assert all(
        abs(count - 10_000) < 400 and abs(mean - 0.5) < 0.015
        for _, count, mean in stats
    )


def distances(spark, point_pairs):
    expr = geodesy.geodesic_km("lat1", "lon1", "lat2", "lon2")
    return [
        km
        for (km,) in evaluate(
            spark,
            "lat1 double, lon1 double, lat2 double, lon2 double",
            point_pairs,
            expr,
        )
    ]


def test_known_geodesics(spark):
    half_meridian = 20003.931459
    cases = {
        (13, 77.6, 13.1, 77.6): 11.063091,
        (0, 0, 0, 0.01): 1.113195,
        (0, 179.995, 0, -179.995): 1.113195,
        (90, 0, -90, 0): half_meridian,
        (0, 0, 0, 180): half_meridian,
        (-24, 72, 24, -108): half_meridian,
        (-30, 0, 29.9, 179.8): 19989.832828,
    }
    assert distances(spark, cases) == pytest.approx([*cases.values()], abs=2e-5)
    assert distances(spark, [(-24.5, 72.25, -24.5, 72.25), (10, 180, 10, -180)]) == [
        0,
        0,
    ]


def test_distances_match_forward_geodesic_reference(spark):
    rng = random.Random(1)
    lengths = [0.001, 0.5, 4, 7, 30, 900, 7000, 9900, 12000, 19000, 19900] * 2
    starts = [(rng.uniform(-89, 89), rng.uniform(-180, 180)) for _ in lengths]
    point_pairs = [
        (*start, *brute_force.geodesic_destination(*start, rng.uniform(0, 360), km))
        for start, km in zip(starts, lengths)
    ]
    assert distances(spark, point_pairs) == pytest.approx(lengths, rel=1e-9, abs=1e-9)
