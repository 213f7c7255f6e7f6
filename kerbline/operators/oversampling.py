"""Class balancing by synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from kerbline.functions.expressions import double, text, string_literals, with_columns
from kerbline.functions.geodesy import z_order
from kerbline.functions.hashing import uniform_fraction, uniform_index
from kerbline.operators.cell_search import nearest_pairs
from kerbline.operators.features import SEED
from kerbline.operators.joins import LookupTable, total_bytes_expr
from kerbline.operators.nearest import SQUARED_MISMATCH, SearchSpace
from kerbline.operators.ordering import first_per_group, add_row_numbers
from kerbline.schema import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES, existing_columns
from kerbline.sources.scratch import spill

NUM_NEIGHBOURS = 5

# Sort events first by grid cells so large that the distance between cells dominates all other features. This groups
# events with outlier coordinates, such as 0 or 999, together and keeps their search radius small.
_AREA_DEGREES = 8
# Sort next by hour, whose differences are also squared, then by the lowest-cardinality features, so that adjacent
# events match on as many features as possible.
_SORT_ORDER = (
    "hour",
    "event_type",
    "priority",
    "day_name",
    "month",
    "event_cause",
    "zone",
)


@dataclass(frozen=True)
class MinorityClass:
    """The imputed rows of the minority class, numbered from 1 in the ``member`` column."""

    members: LookupTable
    label: int
    size: int
    shortfall: int

    @classmethod
    def of(cls, imputed: DataFrame, negatives: int, positives: int) -> MinorityClass:
        """Select the minority class from imputed training rows, given the class counts. On a tie, select closures."""
        label = int(positives <= negatives)
        columns = existing_columns(imputed, ["id", *FEATURES])
        rows = imputed.filter(f"label = {label}").select("row_key", *columns)
        numbered, totals = add_row_numbers(
            rows, rows.columns, "member", size=total_bytes_expr(rows)
        )
        return cls(
            LookupTable(numbered.drop("row_key"), totals["size"]),
            label,
            totals["rows"],
            abs(negatives - positives),
        )

    def indexed(self, known: DataFrame) -> MinorityClass:
        """Return a copy with each categorical value replaced by its ``feature_index`` in the vocabulary ``known``."""
        rows = self.members.table
        for name in existing_columns(rows, TEXT_FEATURES):
            indexes = known.filter(f"column_name = {text(name)}").selectExpr(
                f"value AS {name}", "feature_index"
            )
            joined = LookupTable.of_stored(indexes).join(rows, name)
            rows = with_columns(joined, **{name: "feature_index"}).select(rows.columns)
        return replace(self, members=LookupTable.spilled(rows))

    def with_rows(self, pairs: DataFrame) -> DataFrame:
        """Join each pair to its ``member`` and ``other_member`` rows, as the structs ``base`` and ``neighbour``."""
        with_base = self.members.select("member", "struct(*) AS base").join(
            pairs, "member", "inner"
        )
        neighbours = self.members.select(
            "member AS other_member", "struct(*) AS neighbour"
        )
        return neighbours.join(with_base, "other_member", "inner")


def find_nearest_neighbours(
    minority: MinorityClass, k: int = NUM_NEIGHBOURS, exact_share: float = 1.0
) -> DataFrame:
    """Return each ``member``'s k nearest ``other_member`` rows, with ``neighbour_rank`` and Euclidean ``distance``.

    Distances match those between one-hot encoded rows, but are computed without encoding. Nearly all pairs differ in
    junction, which would inflate every search radius, so the search excludes that feature and runs twice: within the
    member's junction, and across all members. Results are exact for at least ``exact_share`` of the members.
    """
    rows = minority.members.table
    categorical_cols = [
        name for name in existing_columns(rows, TEXT_FEATURES) if name != "junction"
    ]
    numeric_cols = existing_columns(rows, NUMERIC_FEATURES)
    junction_hash = "xxhash64(junction)" if "junction" in rows.columns else "0L"
    points = rows.selectExpr(
        "member",
        f"{junction_hash} AS junction",
        f"explode(array_distinct(array({junction_hash}, 0L))) AS scope",
        *(f"xxhash64({name}) AS {name}" for name in categorical_cols),
        *(f"coalesce({name}, 0D) AS {name}" for name in numeric_cols),
    )
    z_order_keys = (
        [z_order("latitude", "longitude")]
        if {"latitude", "longitude"} <= set(numeric_cols)
        else []
    )
    grid_keys = [
        f"rint({name} / {_AREA_DEGREES})"
        for name in ("latitude", "longitude")
        if name in numeric_cols
    ]
    sort_keys = (
        "scope",
        *grid_keys,
        *existing_columns(rows, _SORT_ORDER),
        *z_order_keys,
        *numeric_cols,
    )
    space = SearchSpace(
        tuple(numeric_cols), sort_keys, tuple(categorical_cols), scope=("scope",)
    )
    pairs = (
        nearest_pairs(points, "member", space, k, exact_share=(1 + exact_share) / 2)
        .filter("scope = junction OR junction <> other_junction")
        .selectExpr(
            "member",
            "other_member",
            f"sqrt(squared_distance + IF(junction = other_junction, 0D, {double(SQUARED_MISMATCH)})) AS distance",
        )
    )
    return spill(
        first_per_group(
            pairs, ["member"], ["distance", "other_member"], k, "neighbour_rank"
        )
    )


def generate_synthetic_samples(minority: MinorityClass, seed: int = SEED) -> DataFrame:
    """Generate enough samples to balance the classes, or none if the minority class has fewer than two rows.

    Each sample interpolates by ``fraction`` from a ``base`` row to one of its nearest ``neighbour`` rows.
    """
    spark = minority.members.table.sparkSession
    num_neighbours = min(NUM_NEIGHBOURS, minority.size - 1)
    draws = spark.range(
        1, (minority.shortfall if num_neighbours > 0 else 0) + 1
    ).selectExpr(
        "id AS sample_no",
        f"{minority.label} AS label",
        f"{uniform_index('id', max(minority.size, 1), seed, 'base')} AS member",
        f"CAST({uniform_index('id', max(num_neighbours, 1), seed, 'neighbour')} AS INT) AS neighbour_rank",
        f"{uniform_fraction('id', seed, 'fraction')} AS fraction",
    )
    neighbours = LookupTable.of_stored(
        find_nearest_neighbours(minority).drop("distance")
    )
    pairs = neighbours.join(draws, ["member", "neighbour_rank"], "inner")
    return minority.with_rows(pairs).select(
        "sample_no", "label", "base", "neighbour", "fraction"
    )


def encode_samples(samples: DataFrame, known: DataFrame) -> DataFrame:
    """Encode samples of a ``MinorityClass`` that is ``indexed`` by the vocabulary ``known`` as sparse vectors.

    Where the base and neighbour categories differ, their two one-hot values sum to 1. Each vector is built from a
    single row, so no shuffle is needed.
    """
    numeric_vocab = known.filter(
        f"column_name IN ({string_literals(NUMERIC_FEATURES)})"
    ).select("column_name", "feature_index")
    numeric_indexes, entries = dict(numeric_vocab.collect()), []
    for name in (
        name for name in FEATURES if name in samples.schema["base"].dataType.names
    ):
        start, end = f"base.{name}", f"neighbour.{name}"
        if name in TEXT_FEATURES:
            entries += [
                (start, f"IF({start} = {end}, 1D, 1 - fraction)"),
                (end, f"IF({start} = {end}, 0D, fraction)"),
            ]
        elif name in numeric_indexes:
            entries.append(
                (numeric_indexes[name], f"{start} + fraction * ({end} - {start})")
            )
    entry_structs = ", ".join(
        f"struct({index} AS feature_index, {value} AS value)"
        for index, value in entries
    )
    non_zero = f"filter(array({entry_structs}), cell -> cell.feature_index IS NOT NULL AND cell.value <> 0)"
    vectors = with_columns(
        samples,
        base_id="base.id",
        neighbour_id="neighbour.id",
        cells=f"sort_array({non_zero})",
    )
    metadata_cols = ["sample_no", "label", "base_id", "neighbour_id", "fraction"]
    return vectors.selectExpr(
        *metadata_cols,
        "cells.feature_index AS feature_indexes",
        "cells.value AS feature_values",
    )
