"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def index_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ..., start + count - 1`` for each start and count."""
    offsets = np.repeat(starts - np.cumsum(counts) + counts, counts)
    return offsets + np.arange(len(offsets))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal keys. The keys must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def batch_slices(num_rows: int, batch_size: int) -> Iterator[slice]:
    """Split ``num_rows`` rows into slices of at most ``batch_size``."""
    return (
        slice(start, min(start + batch_size, num_rows))
        for start in range(0, num_rows, batch_size)
    )


def union_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find groups of ``a[i]`` and ``b[i]`` in place.

    On entry and on return, ``roots`` maps each element to the smallest member of its group.
    """
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def spanning_edges(
    roots: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, which connects each group without listing all pairs."""
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return node_ids[non_roots], node_ids[roots[non_roots]]


def iter_utf8(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes. Nulls become empty bytes."""
    return (text.as_buffer().to_pybytes() if text.is_valid else b"" for text in texts)


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    return (text.decode(errors="replace") for text in iter_utf8(texts))


def iter_with_memory_release(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Release unused Arrow memory before yielding each batch. A reused worker would otherwise hold it indefinitely."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        yield batch


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans two batches. Groups must be of bounded size."""
    remainder = None
    for batch in filter(len, batches):
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_start = np.flatnonzero(
            run_starts(*(combined[key].to_numpy() for key in keys))
        )[-1]
        if last_start:
            yield combined.slice(0, last_start)
        remainder = combined.slice(last_start)
    if remainder is not None:
        yield remainder


class CharacterMap:
    """Translate text with a per-character function whose result is cached for each distinct character.

    The function returns one character, or an empty string to delete it. The output is an array of code points that
    starts and ends with a space, with consecutive spaces collapsed.
    """

    _UNSEEN, _DELETED, _SPACE = 0, 1, 32

    def __init__(self, rule: Callable[[str], str]) -> None:
        self._rule = rule
        self._table = np.zeros(0x110000, np.uint32)

    def __call__(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        mapped = self._table.take(code_points)
        if mapped.min() == self._UNSEEN:
            for code_point in np.unique(code_points[mapped == self._UNSEEN]).tolist():
                self._table[code_point] = ord(
                    self._rule(chr(code_point)) or chr(self._DELETED)
                )
            mapped = self._table.take(code_points)
        if mapped.min() == self._DELETED:
            mapped = mapped[mapped != self._DELETED]
        non_space = mapped != self._SPACE
        return mapped[np.concatenate([[True], non_space[1:] | non_space[:-1]])]
