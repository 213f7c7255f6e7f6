"""Skew-resistant joins to a lookup table, using broadcasting or key salting."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, StringType

from kerbline.functions.expressions import quoted, unique_column_name
from kerbline.functions.hashing import content_hash
from kerbline.sources.scratch import materialize_with_totals, spill_with_totals

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 1_000_000
MAX_HOT_KEYS = 100_000
# Inside a loop, this many broadcasts share the size budget of one regular broadcast.
BROADCASTS_PER_LOOP = 64


def broadcast_if_small(table: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the table's size is within the broadcast threshold."""
    return broadcast(table) if size_bytes <= BROADCAST_BYTES else table


def broadcast_if_tiny(table: DataFrame, size_bytes: int) -> DataFrame:
    """Broadcast the table only if it is very small; otherwise hint a sort-merge join.

    Use this when both sides are similar in size, where a broadcast saves little but still goes through the driver.
    """
    return (
        broadcast(table)
        if size_bytes * BROADCASTS_PER_LOOP <= BROADCAST_BYTES
        else table.hint("merge")
    )


def total_bytes_expr(table: DataFrame) -> str:
    """Return a SQL aggregate expression that estimates the table's in-memory size in bytes."""
    size_exprs = [f"{16 + 8 * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(2L * octet_length(CAST({quoted(field.name)} AS STRING)), 0)"
            )
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"


@dataclass(frozen=True)
class LookupTable:
    """A table with at most a few rows per join key, and its estimated size.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled, and hot keys are salted to
    distribute their rows across several tasks.
    """

    table: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> LookupTable:
        """Materialize the table and estimate its size in the same pass."""
        materialized_df, totals = materialize_with_totals(
            table, size=total_bytes_expr(table)
        )
        return cls(materialized_df, totals["size"])

    @classmethod
    def spilled(cls, table: DataFrame) -> LookupTable:
        """Like ``of``, but spill the table to Parquet, which suits loops and potentially large lookups."""
        spilled_df, totals = spill_with_totals(table, size=total_bytes_expr(table))
        return cls(spilled_df, totals["size"])

    @classmethod
    def of_stored(cls, table: DataFrame) -> LookupTable:
        """Wrap an already saved or materialized table, estimating its size without copying it."""
        return cls(table, table.selectExpr(total_bytes_expr(table)).first()[0])

    @property
    def is_empty(self) -> bool:
        return not self.size_bytes

    def select(self, *expressions: str) -> LookupTable:
        """Select or rename columns, keeping the original size estimate."""
        return LookupTable(self.table.selectExpr(*expressions), self.size_bytes)

    def join(
        self, rows: DataFrame, on: str | list[str], how: str = "left"
    ) -> DataFrame:
        """Join ``rows`` to the lookup table, with the join keys as the first output columns.

        ``how`` must be ``left``, ``inner``, ``semi`` or ``anti``.
        """
        join_keys = [on] if isinstance(on, str) else on
        if self.size_bytes <= BROADCAST_BYTES or rows.isStreaming:
            return rows.join(
                broadcast_if_small(self.table, self.size_bytes), join_keys, how
            )
        return _salted_join(rows, self.table, join_keys, how)

    def join_in_loop(self, rows: DataFrame, key: str, row_count: int) -> DataFrame:
        """Left join ``rows`` to the lookup table inside an iterative algorithm.

        Every broadcast goes through the driver, so only very small tables are broadcast. ``row_count`` is the size
        of ``rows``, used to skip hot key detection when there are too few rows for any key to be hot.
        """
        if self.size_bytes * BROADCASTS_PER_LOOP <= BROADCAST_BYTES:
            return self.join(rows, key)
        if row_count <= ROWS_PER_SALT:
            return rows.join(self.table.hint("merge"), key, "left")
        return _salted_join(rows, self.table, [key], "left")


def _salted_join(
    rows: DataFrame, table: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join by splitting each hot key across salt buckets and replicating its lookup rows to every bucket.

    The salt is a hash of the row's content and source partition ID. This distributes even identical rows and, unlike
    a random salt, is deterministic across task retries. Each bucket targets ``ROWS_PER_SALT`` rows, or more if over
    ``MAX_HOT_KEYS`` keys could exceed that threshold. This bounds the size of the hot key broadcast.
    """
    if how in ("inner", "semi"):
        rows = rows.filter(
            " AND ".join(f"{quoted(name)} IS NOT NULL" for name in join_keys)
        )
    key = f"struct({', '.join(map(quoted, join_keys))})"
    hot_key_col, num_salts_col, salt_col = (
        unique_column_name(rows, name) for name in ("_hot_key", "_salts", "_salt")
    )
    key_counts_df = (
        rows.selectExpr(f"{key} AS {hot_key_col}")
        .groupBy(hot_key_col)
        .count()
        .filter(f"count > {ROWS_PER_SALT}")
    )
    frequent_keys_df, totals = spill_with_totals(key_counts_df, rows="sum(count)")
    if not totals["rows"]:
        return rows.join(table.hint("merge"), join_keys, how)
    rows_per_salt = max(ROWS_PER_SALT, math.ceil(totals["rows"] / MAX_HOT_KEYS))
    hot_keys_df = broadcast(
        frequent_keys_df.filter(f"count > {rows_per_salt}").selectExpr(
            hot_key_col, f"ceil(count / {rows_per_salt}) AS {num_salts_col}"
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(hot_keys_df, expr(f"{key} <=> {hot_key_col}"), "left")
        return joined_df.selectExpr(
            *map(quoted, df.columns), f"{salt_expr} AS {salt_col}"
        )

    salted_df = add_salt(
        rows,
        f"nvl2({num_salts_col}, pmod(xxhash64({content_hash(rows)}, spark_partition_id()), {num_salts_col}), 0L)",
    )
    replicated_df = add_salt(
        table, f"explode(sequence(0L, coalesce({num_salts_col}, 1L) - 1))"
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, salt_col], how
    ).drop(salt_col)
