"""Input tables in which nearly every value is an edge case. The text is synthetic and deliberately malformed."""

import datetime
import random

from kerbline.schema import TABLES

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "all",
    "O'Neil",
    'a "b", c',
    "x\\",
    "a\r\nb",
    "${x}",
    "É",
    "é",
    "\uffff",
    "🚧",
    "Z",
    "a",
]
TIMESTAMPS = [
    datetime.datetime(2024, 3, 10, 2, 30),
    datetime.datetime(1969, 12, 31, 23, 59, 59, 999999),
]
TIMESTAMPS += [
    datetime.datetime(2024, 3, 10, 5),
    datetime.datetime(9999, 12, 31),
    datetime.datetime(1000, 1, 1),
]
IDS = [*range(40), *[7] * 20, -(2**63), 2**63 - 1]
PROBABILITIES = [
    None,
    -1.0,
    0.0,
    0.3,
    0.5,
    0.6,
    0.75,
    0.8,
    1.0,
    80.0,
    0.12345,
    0.99995,
    1e-300,
    float("inf"),
]
JUNCTIONS = [*EDGE_CASE_STRINGS, *["hot"] * 8]

VALUES_BY_COLUMN = {
    "id": IDS,
    "event_id": IDS,
    "file_id": [-1, 0, 0, 2**62],
    "line_no": [0, 1, 2, 2, 9],
    "line": EDGE_CASE_STRINGS[1:],
    "event_type": [None, "planned", "PLANNED", "planned ", "planned\n"],
    "event_cause": [
        *EDGE_CASE_STRINGS,
        "structurally",
        "VIP Festival",
        "vİp",
        "Re-CONSTRUCTION",
    ],
    "zone": EDGE_CASE_STRINGS,
    "junction": JUNCTIONS,
    "blocked_junction": JUNCTIONS,
    "destination": JUNCTIONS,
    "priority": [None],
    "latitude": [None, 0.0, -0.0, 90.0, -90.0, 90.5, 12.25, -33.5],
    "longitude": [None, 0.0, 180.0, -180.0, 999.0, 77.5],
    "requires_road_closure": [None, True, True, False],
    "road_blocked": [None, "", "eYEs", "no"],
    "start_datetime": [
        *(
            None,
            "",
            "2024-02-30 10:00:00",
            "2024-03-10 02:30:00",
            "2024-03-17T02:00:00.1234567+0530",
        ),
        *(
            "2024-03-09 07:00:00Z",
            "2024-03-09T07:00:00",
            "2024-03-09 24:00:00",
            "1000-01-01 20:59:59",
        ),
    ],
    "description": EDGE_CASE_STRINGS,
    "hour": [None, -1, 0, 7, 24],
    "day_name": [None, "Sunday", " Sunday"],
    "month": [None, "March", "Smarch"],
    "is_weekend": [None, 0, 1, 2],
    "is_peak_hour": [None, 0, 1, -1],
    "probability": PROBABILITIES,
    "closure_probability": PROBABILITIES,
    "forecaster": ["", "desk", "Desk"],
    "withdrawn": [True, False, False],
    "staffing_id": [None, 1, 2],
    "needed_at": [None, *TIMESTAMPS],
    **dict.fromkeys(
        ["logged_at", "revised_at", "issued_at", "requested_at"], TIMESTAMPS
    ),
}
ROW_COUNTS = {"road_events": 400, "event_revisions": 30}
TABLES_ALLOWING_DUPLICATES = ("road_events", "event_revisions", "staffing_requests")


def generate_edge_case_rows(seed=0):
    """Generate rows for every input table. Except in ``road_events``, the first column holds shuffled sequential IDs."""
    rng, tables = random.Random(seed), {}
    for table, (id_column, *columns) in TABLES.items():
        num_rows = ROW_COUNTS.get(table, 100)
        ids = (
            rng.choices(IDS, k=num_rows)
            if table == "road_events"
            else rng.sample(range(num_rows), num_rows)
        )
        rows = [
            {
                id_column: row_id,
                **{name: rng.choice(VALUES_BY_COLUMN[name]) for name in columns},
            }
            for row_id in ids
        ]
        tables[table] = (
            rows + rows[:20] + rows[:1] * (num_rows // 2)
            if table in TABLES_ALLOWING_DUPLICATES
            else rows
        )
    return tables
