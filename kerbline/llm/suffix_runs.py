"""Encoding and merging of sorted suffix runs for the shuffle (Bingmann, Sanders and Schimek, 2020)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# A suffix is (text truncated to the relevant length, relevant preceding bytes, start location).
Origin = tuple[int, int, int]
Suffix = tuple[bytes, bytes, Origin]

_EXHAUSTED = (-1, None)
_STRIDE = 24


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the longest common prefix (LCP) length, assuming the first ``known`` bytes already match."""
    end = min(len(a), len(b))
    while known < end:
        stop = min(known + _STRIDE, end)
        if difference := int.from_bytes(a[known:stop]) ^ int.from_bytes(b[known:stop]):
            return stop - (difference.bit_length() + 7) // 8
        known = stop
    return end


def encode_run(suffixes: Sequence[Suffix]) -> bytes:
    """Front-code sorted suffixes, storing each as its LCP length with the previous suffix plus the remaining bytes."""
    metadata, chunks, previous = [], [], b""
    for text, left_context, origin in suffixes:
        lcp = common_prefix(previous, text)
        metadata += lcp, len(left_context), len(text) - lcp, *origin
        chunks += left_context, text[lcp:]
        previous = text
    columns = np.array(metadata, "<i8").reshape(-1, 6).T.tobytes()
    header, body = (zstandard.compress(part, 1) for part in (columns, b"".join(chunks)))
    return b"".join([len(header).to_bytes(4), header, body])


def decode_run(run: bytes) -> Iterator[tuple[int, Suffix]]:
    """Yield ``(lcp, suffix)`` pairs from an encoded run, where ``lcp`` is relative to the previous suffix."""
    body_start = 4 + int.from_bytes(run[:4])
    metadata = np.frombuffer(zstandard.decompress(run[4:body_start]), "<i8").reshape(6, -1)
    body, text, end = zstandard.decompress(run[body_start:]), b"", 0
    for lcp, context_length, tail_length, id_hash, text_hash, position in zip(*metadata.tolist()):
        start, tail_start = end, end + context_length
        end = tail_start + tail_length
        text = text[:lcp] + body[tail_start:end]
        yield lcp, (text, body[start:tail_start], (id_hash, text_hash, position))


def merge_runs(runs: Sequence[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """Merge decoded runs with an LCP-aware loser tree, which avoids comparing known prefixes again.

    Each node stores the loser of its comparison and the loser's LCP length with the winner. When the overall winner is
    replaced, all LCPs on its path are relative to the suffix just emitted. The suffix with the longer LCP sorts first,
    so bytes are compared only when the LCPs are equal, starting at that offset.
    """
    num_runs = len(runs)
    # Initial LCPs are relative to the empty string. The first run to reach a node is stored until a second arrives.
    heads, losers, node_lcps = [None] * num_runs, [None] * num_runs, [0] * num_runs

    def advance(winner: int) -> tuple[int | None, int]:
        lcp, heads[winner] = next(runs[winner], _EXHAUSTED)
        node = (winner + num_runs) >> 1
        while node:
            loser = losers[node]
            if loser is None or node_lcps[node] > lcp:
                losers[node], node_lcps[node], winner, lcp = winner, lcp, loser, node_lcps[node]
                if loser is None:
                    break
            elif node_lcps[node] == lcp >= 0:
                winner_text, loser_text = heads[winner][0], heads[loser][0]
                node_lcps[node] = pair_lcp = common_prefix(winner_text, loser_text, lcp)
                if loser_text[pair_lcp : pair_lcp + 1] < winner_text[pair_lcp : pair_lcp + 1]:
                    losers[node], winner = winner, loser
            node >>= 1
        return winner, lcp

    winner, lcp = None, -1
    for run_index in range(num_runs):
        winner, lcp = advance(run_index)
    while lcp >= 0:
        yield lcp, heads[winner]
        winner, lcp = advance(winner)
