"""Row fingerprints and deterministic pseudorandom values.

Values are derived from hashes instead of ``rand()``, so they are stable across repartitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, VariantType

from kerbline.functions.expressions import double, quoted, text

_MANTISSA_STEPS = 2**53


def row_hash(columns: Iterable[str], seed: int = 0) -> str:
    """Compute a 64-bit hash of the columns. ``xxhash64`` skips nulls, so each value is followed by its null flag."""
    hash_inputs = ", ".join(
        f"{quoted(name)}, isnull({quoted(name)})" for name in columns
    )
    return f"xxhash64({seed}L, {hash_inputs})"


def content_hash(df: DataFrame) -> str:
    """Hash a DataFrame's atomic, non-variant columns for deterministic partitioning or ordering."""
    atomic_cols = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, AtomicType) and f.dataType != VariantType()
    ]
    return row_hash(atomic_cols) if atomic_cols else "0L"


def fingerprint_columns(columns: list[str]) -> dict[str, str]:
    """Build a 128-bit fingerprint from two hashes. The chance of any collision in a trillion rows is about 1e-15."""
    return {
        "_print_1": row_hash(columns, seed=1),
        "_print_2": row_hash(reversed(columns), seed=2),
    }


def uniform_index(key: str, num_choices: int, seed: int, salt: str) -> str:
    """Draw a uniform integer from 1 to ``num_choices``. Draws with different salts are independent."""
    return f"pmod(xxhash64({seed}L, {text(salt)}, {key}), {num_choices}L) + 1"


def uniform_fraction(key: str, seed: int, salt: str) -> str:
    """Draw a uniform value from [0, 1)."""
    return f"({uniform_index(key, _MANTISSA_STEPS, seed, salt)} - 1) / {double(_MANTISSA_STEPS)}"
