"""Parse CSV exports with varying schemas from one table of records: ``record_id``, ``file_id``, ``line_no``, ``line``.

Records are joined to their file's header and parsed without repartitioning by file, so a very large file is
processed with the same parallelism as any other data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from kerbline.functions.csv_fields import (
    parse_header,
    parse_record,
    cast_value,
    is_complete_record,
)
from kerbline.functions.event_time import DAY_NAMES, SCORING_PEAK_HOURS
from kerbline.functions.expressions import (
    case_when,
    unpivot,
    named,
    quoted,
    text,
    string_literals,
    with_columns,
)
from kerbline.functions.roles import infer_header_roles
from kerbline.operators.cleaning import with_calendar, with_flags, with_impact
from kerbline.operators.joins import LookupTable
from kerbline.operators.ordering import first_per_group
from kerbline.schema import EVENT_TYPES, FEATURES
from kerbline.sources.csv_files import infer_type_expr
from kerbline.sources.scratch import spill

EXPORT_TYPES = {
    name: dtype for name, dtype in EVENT_TYPES.items() if name != "logged_at"
}
DERIVED_COLUMNS = ("hour", "day_name", "month", "impact_score", "impact_category")
MAX_COLUMNS = 2_000

_FILE_ORDER = ["line_no", "record_id"]
_TIME_FEATURES = {
    "hour": "int",
    "day_name": "string",
    "month": "string",
    "is_weekend": "int",
    "is_peak_hour": "int",
}
# Top-N limits for profiles: values listed per role, and event types in the event-by-zone crosstab.
_LISTED_VALUES, _CROSSED_EVENTS = 15, 10


def _field_value_expr(name_expr: str) -> str:
    return f"get(fields, int(array_position(names, {name_expr})) - 1)"


def _typed_field_expr(name: str) -> str:
    return cast_value(_field_value_expr(text(name)), EXPORT_TYPES[name])


def parse_file_headers(records: DataFrame) -> DataFrame:
    """Return each file's header record id, column ``names`` (null if quoting is malformed) and ``usable`` flag."""
    first_records_df = records.groupBy("file_id").agg(
        *named(first=f"min(struct({', '.join(_FILE_ORDER)}, line))")
    )
    headers_df = first_records_df.selectExpr(
        "file_id",
        "first.record_id AS header_id",
        f"IF({is_complete_record('first.line')}, {parse_header('first.line')}, NULL) AS names",
        "first.line <> '' AS usable",
    )
    return with_columns(
        headers_df,
        usable="usable AND names IS NOT NULL AND size(array_distinct(names)) = size(names)",
    )


def resolve_column_roles(
    records: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the column name assigned to each role, per file."""
    roles = infer_header_roles("names", overrides)
    return parse_file_headers(records).selectExpr(
        "file_id", *(f"{expr} AS {role}_column" for role, expr in roles.items())
    )


class ExportViews:
    """Views over a table of CSV records that share a single header-parsing pass."""

    def __init__(self, records: DataFrame) -> None:
        self._records = records
        self._headers = LookupTable.of(parse_file_headers(records))

    @cached_property
    def _data(self) -> DataFrame:
        return self._headers.join(self._records.filter("line <> ''"), "file_id").filter(
            "record_id <> header_id"
        )

    @cached_property
    def _checked(self) -> DataFrame:
        """Data records with their parsed ``fields`` and first rejection ``reason``, if any.

        Both columns are wrapped in a generator to stop Spark from re-evaluating them in every filter that uses them.
        """
        fields_expr = (
            f"IF(usable AND {is_complete_record('line')}, {parse_record('line')}, NULL)"
        )
        parsed_df = self._data.selectExpr(
            "*", f"explode(array({fields_expr})) AS fields"
        )
        cast_failures = [
            f"{_field_value_expr(text(name))} IS NOT NULL AND {_typed_field_expr(name)} IS NULL"
            for name, dtype in EXPORT_TYPES.items()
            if dtype != "string"
        ]
        rejection_reasons = {
            "NOT usable": "'bad_header'",
            "fields IS NULL": "'bad_quoting'",
            "size(fields) > size(names)": "'too_many_fields'",
            " OR ".join(cast_failures): "'bad_value'",
        }
        return parsed_df.selectExpr(
            "*", f"explode(array({case_when(rejection_reasons)})) AS reason"
        )

    def preview(self, num_rows: int = 5) -> DataFrame:
        """Return the first ``num_rows`` raw data records of each file."""
        preview_df = first_per_group(
            self._data, ["file_id"], _FILE_ORDER, num_rows, "row_no"
        )
        return preview_df.select("file_id", "row_no", "record_id", "line")

    def rejected(self) -> DataFrame:
        """Return the records that failed validation, with the rejection reason."""
        return self._checked.filter("reason IS NOT NULL").select(
            "record_id", "file_id", "line_no", "reason", "line"
        )

    def accepted(self) -> DataFrame:
        """Return the valid data records as typed events. Columns missing from a file are null."""
        typed_exprs = (f"{_typed_field_expr(name)} AS {name}" for name in EXPORT_TYPES)
        return self._checked.filter("reason IS NULL").selectExpr(
            "record_id", "file_id", *typed_exprs
        )

    def files(self) -> DataFrame:
        """Return the ``file_id`` of every file."""
        return self._headers.table.select("file_id")

    def schemas(self) -> DataFrame:
        """Infer each column's type and count its null and non-null values, for every file with a usable header."""
        parsed_df = self._checked.filter(
            "size(fields) <= size(names) AND fields IS NOT NULL"
        )
        fields_df = parsed_df.selectExpr(
            "file_id", "names", "fields", "1 AS records"
        ).union(
            self._headers.table.filter("usable").selectExpr(
                "file_id", "names", "NULL", "0"
            )
        )
        values_df = fields_df.selectExpr(
            "*", "posexplode(names) AS (place, column_name)"
        ).selectExpr(
            "file_id",
            "place + 1 AS position",
            "column_name",
            "get(fields, place) AS value",
            "records",
        )
        agg_exprs = named(
            inferred_type=infer_type_expr("value", if_empty="empty"),
            null_values="sum(records) - count(value)",
            filled_values="count(value)",
        )
        return values_df.groupBy("file_id", "position", "column_name").agg(*agg_exprs)

    def processed(
        self, overrides: Mapping[str, str] | None = None, formats: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate accepted records within each file, then add the role values and ``DERIVED_COLUMNS``."""
        padded_fields_expr = "concat(fields, array_repeat(string(NULL), size(names) - size(fields))) AS fields"
        deduplicated_df = (
            self._checked.filter("reason IS NULL")
            .selectExpr("file_id", padded_fields_expr)
            .distinct()
        )
        roles = infer_header_roles("names", overrides)
        role_columns = (f"{expr} AS {role}_column" for role, expr in roles.items())
        role_lookup = self._headers.select("file_id", "names", *role_columns)
        values_df = role_lookup.join(deduplicated_df, "file_id").selectExpr(
            "file_id",
            "names",
            "fields",
            f"{_typed_field_expr('id')} AS id",
            *(
                f"{_field_value_expr(f'{role}_column')} AS {role}_value"
                for role in roles
            ),
        )
        return with_impact(
            with_calendar(values_df, "time_value", formats), "event_value", "road_value"
        ).drop("time_value")

    def with_features(self, formats: Sequence[str]) -> DataFrame:
        """Return accepted records with the model features and a ``missing`` array of those the file can't supply.

        Time features absent from a file are derived from its ``start_datetime``, using the scoring peak hours.
        """
        typed_exprs = [
            f"{_typed_field_expr(name)} AS {name}"
            for name in (*FEATURES, "start_datetime")
            if name in EXPORT_TYPES
        ]
        valid_df = self._checked.filter("reason IS NULL").selectExpr(
            "record_id", "file_id", "names", "fields", *typed_exprs
        )
        time_exprs = {}
        for name, dtype in _TIME_FEATURES.items():
            value_expr = cast_value(
                _field_value_expr(text(name)), "bigint" if dtype == "int" else dtype
            )
            time_exprs[name] = (
                f"IF(array_contains(names, {text(name)}), try_cast({value_expr} AS {dtype}), {name})"
            )
        derivable_expr = f"IF(array_contains(names, 'start_datetime'), array({string_literals(_TIME_FEATURES)}), array())"
        missing_expr = f"array_except(array({string_literals(FEATURES)}), concat(names, {derivable_expr}))"
        enriched_df = with_flags(
            with_calendar(valid_df, formats=formats), SCORING_PEAK_HOURS
        )
        return with_columns(enriched_df, **time_exprs, missing=missing_expr)

    def any_has_column(self, name: str) -> bool:
        """Return whether any file with a usable header has the column."""
        return not self._headers.table.filter(
            f"usable AND array_contains(names, {text(name)})"
        ).isEmpty()

    def column_names(self) -> list[str] | None:
        """Return the column names of all usable headers by average position, or None if they exceed ``MAX_COLUMNS``."""
        positions_df = self._headers.table.filter("usable").selectExpr(
            "posexplode(names) AS (place, name)"
        )
        ordered_df = (
            positions_df.groupBy("name")
            .agg(*named(place="avg(place)"))
            .orderBy("place", "name")
        )
        names = [row.name for row in ordered_df.take(MAX_COLUMNS + 1)]
        return names if len(names) <= MAX_COLUMNS else None


def to_processed_events(processed_df: DataFrame) -> DataFrame:
    """Convert ``ExportViews.processed`` rows to events, resolving all but ``DERIVED_COLUMNS`` by header name."""
    return processed_df.selectExpr(
        *(f"{_typed_field_expr(name)} AS {name}" for name in EXPORT_TYPES),
        *DERIVED_COLUMNS,
    )


def profile_exports(processed_df: DataFrame, roles_df: DataFrame) -> DataFrame:
    """Count ``events`` per file, ``report`` and ``value``, given the output of ``resolve_column_roles``."""
    reports = {role: f"{role}_value" for role in ("event", "zone", "junction", "road")}
    reports |= {
        "hour": "string(hour)",
        "weekday": "day_name",
        "impact": "impact_category",
    }
    group_keys = ["file_id", "report", "value"]
    agg_exprs = named(events="sum(events)")
    unpivoted_df = processed_df.selectExpr(
        "file_id", unpivot(reports, "report"), "1L AS events"
    ).filter("value IS NOT NULL")
    dated_files_df = roles_df.filter("time_column IS NOT NULL").join(
        processed_df.select("file_id").distinct(), "file_id", "semi"
    )
    weekday_spine_df = dated_files_df.selectExpr(
        "file_id", "'weekday'", f"explode(array({string_literals(DAY_NAMES)}))", "0L"
    )
    counts_df = spill(
        unpivoted_df.union(weekday_spine_df).groupBy(group_keys).agg(*agg_exprs)
    )
    is_top_n_report = "report IN ('event', 'zone', 'junction')"
    top_values_df = first_per_group(
        counts_df.filter(is_top_n_report),
        group_keys[:2],
        [desc("events"), "value"],
        _LISTED_VALUES,
        "rank",
    )

    top_events_df = top_values_df.filter(
        f"report = 'event' AND rank <= {_CROSSED_EVENTS}"
    )
    pairs_df = processed_df.selectExpr(
        "file_id", "event_value AS value", "zone_value", "1L AS events"
    ).dropna()
    pairs_df = spill(
        pairs_df.groupBy("file_id", "value", "zone_value")
        .agg(*agg_exprs)
        .join(top_events_df, ["file_id", "value"], "semi")
    )
    event_types_df, zones_df = (
        pairs_df.select("file_id", name).distinct() for name in ("value", "zone_value")
    )
    grid_df = (
        LookupTable.of(event_types_df)
        .join(zones_df, "file_id", "inner")
        .selectExpr("file_id", "value", "zone_value", "0L")
    )
    crosstab_df = (
        pairs_df.union(grid_df)
        .groupBy("file_id", "value", "zone_value")
        .agg(*agg_exprs)
    )
    frequencies_df = (
        top_values_df.drop("rank")
        .union(counts_df.filter(f"NOT {is_top_n_report}"))
        .selectExpr(*group_keys, "'' AS zone_value", "events")
    )
    return frequencies_df.unionByName(with_columns(crosstab_df, report="'event_zone'"))


def count_missing_values(processed_df: DataFrame) -> DataFrame:
    """Count missing values per file and column, along with each file's processed row and column counts."""
    values_df = processed_df.selectExpr(
        "file_id", "size(names) AS column_count", "inline(arrays_zip(names, fields))"
    )
    by_column = values_df.groupBy(
        "file_id", "column_count", *named(column_name="names")
    )
    return by_column.agg(
        *named(row_count="count(1)", missing_values="count_if(fields IS NULL)")
    )


def widened(
    records: DataFrame, names: list[str], extra_columns: Sequence[str]
) -> DataFrame:
    """Expand records to one column per name, preserving unknown columns, followed by ``extra_columns``.

    Names that are empty or collide with ``file_id`` or an extra column are prefixed with ``source_``.
    """
    reserved_names = {"", "file_id", *extra_columns}
    used_names = set(names)
    select_exprs = []
    for name in names:
        alias = name
        while alias in reserved_names or (alias != name and alias in used_names):
            alias = f"source_{alias}"
        used_names.add(alias)
        select_exprs.append(f"{_field_value_expr(text(name))} AS {quoted(alias)}")
    return records.selectExpr("file_id", *select_exprs, *extra_columns)


def to_text_records(records: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    """Like ``widened``, but each row has only its own file's columns, as the arrays ``names`` and ``fields``."""
    aliases_expr = f"transform(names, name -> IF(name IN ({string_literals(['', 'file_id', *extra_columns])}), concat('source_', name), name))"
    extra_values = ", ".join(f"string({name})" for name in extra_columns)
    return records.selectExpr(
        f"concat(array('file_id'), {aliases_expr}, array({string_literals(extra_columns)})) AS names",
        f"concat(array(string(file_id)), fields, array({extra_values})) AS fields",
    )
