"""Brute-force reference implementations of logic that SQL can't express. They share no code with the library."""

import heapq
import math
import re
import statistics
from collections import Counter, defaultdict

import numpy as np

NULL_TOKENS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
}
NULL_TOKENS |= {"-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
CATEGORICAL_FEATURES = (
    "event_type",
    "event_cause",
    "zone",
    "junction",
    "priority",
    "day_name",
    "month",
)
NUMERIC_FEATURES = ("hour", "latitude", "longitude", "is_weekend", "is_peak_hour")


def parse_csv_record(line):
    """Parse a CSV record into fields, one character at a time. Return None if the quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1])
                if character == '"'
                else (state, fields[-1] + character)
            )
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character in '"\r\n' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def infer_value_type(value):
    """Infer the narrowest SQL type for a string value."""
    value = value.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", value) and -(2**63) <= int(value) < 2**63:
        return "bigint"
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value):
        return "double"
    return "boolean" if value.lower() in ("true", "false") else "string"


def _is_parseable(column, value):
    if column == "requires_road_closure":
        return value.strip(" ").lower() in ("true", "false", "1", "0")
    allowed_types = {
        "id": ["bigint"],
        "latitude": ["bigint", "double"],
        "longitude": ["bigint", "double"],
    }
    return (
        column not in allowed_types or infer_value_type(value) in allowed_types[column]
    )


def validate_exports(records):
    """Return each file's header, and each non-empty data record with its parsed ``values`` and rejection ``reason``."""
    headers, has_valid_header, results = {}, {}, []
    for record in sorted(
        records, key=lambda record: (record["line_no"], record["record_id"])
    ):
        file_id, fields = record["file_id"], parse_csv_record(record["line"])
        if file_id not in headers:
            headers[file_id] = fields and [name.strip().lower() for name in fields]
            has_valid_header[file_id] = (
                record["line"] and fields and len(set(headers[file_id])) == len(fields)
            )
        elif record["line"]:
            values = {
                name: value
                for name, value in zip(headers[file_id] or (), fields or ())
                if value not in NULL_TOKENS
            }
            if not has_valid_header[file_id]:
                reason = "bad_header"
            elif fields is None:
                reason = "bad_quoting"
            elif len(fields) > len(headers[file_id]):
                reason = "too_many_fields"
            else:
                reason = (
                    None
                    if all(_is_parseable(*item) for item in values.items())
                    else "bad_value"
                )
            results.append({**record, "values": values, "reason": reason})
    return headers, results


def geodesic_destination(latitude, longitude, azimuth, distance_km, num_steps=400):
    """Return the destination point on the WGS-84 ellipsoid by integrating the geodesic equation with RK4."""
    flattening = 1 / 298.257223563
    axes = 6378.137 * np.array([1, 1, 1 - flattening])
    phi, lam, alpha = map(math.radians, (latitude, longitude, azimuth))
    up = np.array(
        [math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi)]
    )
    east = np.array([-math.sin(lam), math.cos(lam), 0])
    heading = math.cos(alpha) * np.cross(up, east) + math.sin(alpha) * east
    state = np.array([axes**2 * up / np.linalg.norm(axes * up), heading])

    def derivative(state):
        normal = state[0] / axes**2
        return np.array(
            [state[1], -normal * (state[1] ** 2 / axes**2).sum() / (normal @ normal)]
        )

    step = distance_km / num_steps
    for _ in range(num_steps):
        k1 = derivative(state)
        k2 = derivative(state + step / 2 * k1)
        k3 = derivative(state + step / 2 * k2)
        state = state + step / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivative(state + step * k3)
        )
    x, y, z = state[0] / axes**2
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


class Graph:
    """An undirected graph built from edge rows."""

    def __init__(self, nodes, edges):
        self.roads = {node: {} for node in nodes}
        for edge in edges:
            self.roads[edge["src"]][edge["dst"]] = self.roads[edge["dst"]][
                edge["src"]
            ] = edge

    def costs(self, source):
        costs, queue = {}, [(0.0, source)]
        while queue:
            cost, junction = heapq.heappop(queue)
            if junction not in costs:
                costs[junction] = cost
                for neighbour, edge in self.roads[junction].items():
                    heapq.heappush(queue, (cost + edge["weight"], neighbour))
        return costs

    def route(self, start, end):
        """Return the lowest-cost path (within 1e-9), or None. Ties are broken by hop count, then lexicographically."""
        cost_to_end = self.costs(end) if end in self.roads else {}
        paths = [(0.0, [start])] if start in cost_to_end else []
        while paths and not any(path[-1] == end for _, path in paths):
            paths = [
                (cost + edge["weight"], [*path, neighbour])
                for cost, path in paths
                for neighbour, edge in self.roads[path[-1]].items()
                if neighbour not in path
                and cost + edge["weight"] + cost_to_end[neighbour]
                <= cost_to_end[start] + 1e-9
            ]
        return min((path for _, path in paths if path[-1] == end), default=None)

    def legs(self, path):
        return [self.roads[src][dst] for src, dst in zip(path, path[1:])]

    def total(self, path, metric):
        return sum((edge[metric] for edge in self.legs(path)), 0.0)


def impute_minority_rows(rows):
    """Return the minority-class rows with nulls imputed by the overall mode (categorical) or median (numeric)."""
    fill_values = {}
    for name in (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES):
        values = [row[name] for row in rows if row[name] is not None]
        fill_values[name] = (
            min(statistics.multimode(values))
            if name in CATEGORICAL_FEATURES
            else statistics.median(values)
        )
    class_counts = Counter(row["label"] for row in rows)
    minority_label = 0 if class_counts[0] < class_counts[1] else 1
    return [
        {
            name: fill_values.get(name) if value is None else value
            for name, value in row.items()
        }
        for row in rows
        if row["label"] == minority_label
    ]


def feature_distances(rows):
    """Return the pairwise distance matrix for imputed rows, with infinity on the diagonal."""
    squared = np.zeros((len(rows), len(rows)))
    for name in (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES):
        column = np.array(
            [row[name] for row in rows],
            dtype=object if name in CATEGORICAL_FEATURES else float,
        )
        squared += (
            2 * (column[:, None] != column)
            if name in CATEGORICAL_FEATURES
            else (column[:, None] - column) ** 2
        )
    np.fill_diagonal(squared, np.inf)
    return np.sqrt(squared)


def encode_features(row):
    """Convert an imputed row to a feature-to-value mapping, one-hot encoding the categorical features."""
    vector = defaultdict(
        float, {f"cat__{name}_{row[name]}": 1.0 for name in CATEGORICAL_FEATURES}
    )
    vector.update({f"num__{name}": float(row[name]) for name in NUMERIC_FEATURES})
    return vector


def roc_auc(rows):
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positives, negatives = (
        np.array([row["probability"] for row in rows if row["label"] == label])
        for label in (1, 0)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)
