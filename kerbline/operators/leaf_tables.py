"""Score fitted MLlib trees with one lookup per feature instead of traversing every tree for every event.

Each leaf maps to a bit, and each feature has a lookup table of reachable-leaf bitmasks. ANDing an event's masks leaves
exactly one leaf per tree (Lucchese et al., 2015). Table size depends on the model, not on the number of events.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, exp, expr

from kerbline.operators.encoding import model_input
from kerbline.operators.features import (
    INDICATOR_PREFIX,
    FillValues,
    numeric_feature_name,
)
from kerbline.schema import TEXT_FEATURES

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_WORD_BITS = 64
# Score events in small chunks so that their bitmasks stay in the CPU cache.
_WORDS_PER_CHUNK = 2**15

# Maps (encoded feature, threshold) to the left and right leaf bitmasks, combined across all matching splits.
_SplitMasks = dict[tuple[str, float], tuple[int, int]]


def closure_probability(
    gbt_model: GBTClassificationModel,
    feature_names: Sequence[str],
    fill_values: FillValues,
) -> Column:
    """Return the predicted closure probability. ``feature_names`` lists the encoded features used in training."""
    cuts, leaf_mask, leaf_values = _parse_trees(gbt_model, feature_names)
    num_words = len(leaf_values) // _WORD_BITS
    # A word with no leaf bit set resolves to index 64, which is padded with zero and adds nothing to the margin.
    padded_leaf_values = np.pad(
        np.reshape(leaf_values, (num_words, _WORD_BITS)), ((0, 0), (0, 1))
    ).ravel()
    lookup_keys, mask_tables = [], []
    for name in fill_values:
        keys, unreachable_masks = (
            _build_categorical_masks if name in TEXT_FEATURES else _build_numeric_masks
        )(name, cuts)
        reachable_bytes = b"".join(
            (leaf_mask ^ mask).to_bytes(8 * num_words, "little")
            for mask in unreachable_masks
        )
        lookup_keys.append(keys)
        mask_tables.append(np.frombuffer(reachable_bytes, "<u8").reshape(-1, num_words))

    @arrow_udf("double")
    def margin(*columns: pa.Array) -> pa.Array:
        mask_indices = [
            (
                pc.index_in(column, keys).fill_null(len(keys)).to_numpy()
                if isinstance(keys, pa.Array)
                else np.searchsorted(keys, column.to_numpy())
            )
            for column, keys in zip(columns, lookup_keys)
        ]
        margins = np.empty(len(columns[0]))
        word_offsets = np.arange(num_words) * (_WORD_BITS + 1)
        chunk_size = max(1, _WORDS_PER_CHUNK // num_words)
        for start in range(0, len(margins), chunk_size):
            reachable = mask_tables[0][mask_indices[0][start : start + chunk_size]]
            for table, indices in zip(mask_tables[1:], mask_indices[1:]):
                reachable &= table[indices[start : start + chunk_size]]
            reachable -= 1
            margins[start : start + chunk_size] = padded_leaf_values.take(
                word_offsets + np.bitwise_count(reachable)
            ).sum(axis=1)
        return pa.array(margins)

    return 1 - 1 / (
        1
        + exp(
            2 * margin(*(expr(model_input(name, fill_values)) for name in fill_values))
        )
    )


def _parse_trees(
    gbt_model: GBTClassificationModel, feature_names: Sequence[str]
) -> tuple[_SplitMasks, int, list[float]]:
    """Return the split masks, the bitmask of all leaves, and the weighted prediction for each bit.

    Each tree starts on a word boundary. Nodes are parsed from the model's debug string because fetching them from
    the JVM takes several calls per node.
    """
    matches = _NODE_PATTERN.findall(gbt_model.toDebugString)
    if len(matches) != gbt_model.totalNumNodes:
        raise ValueError("Only trees that split at thresholds can be scored.")
    nodes = iter(matches)
    cuts = {}
    leaf_mask = 0
    leaf_values = []

    def parse_subtree(weight: float) -> int:
        feature_index, threshold, prediction = next(nodes)
        if prediction:
            leaf_values.append(weight * float(prediction))
            return 1 << (len(leaf_values) - 1)
        split = (feature_names[int(feature_index)], float(threshold))
        left = parse_subtree(weight)
        right = parse_subtree(weight)
        existing_left, existing_right = cuts.get(split, (0, 0))
        cuts[split] = left | existing_left, right | existing_right
        return left | right

    for weight in gbt_model.treeWeights:
        leaf_mask |= parse_subtree(weight)
        leaf_values.extend([0.0] * (-len(leaf_values) % _WORD_BITS))
    return cuts, leaf_mask, leaf_values


def _build_categorical_masks(
    name: str, cuts: _SplitMasks
) -> tuple[pa.Array, list[int]]:
    """Return a categorical feature's indicators used in splits, and an unreachable-leaf mask for each.

    A final mask covers all other values. Categories are mutually exclusive, so no leaf lies on the right branch of
    two of these indicators.
    """
    splits = {
        feature: masks
        for (feature, _), masks in cuts.items()
        if feature.startswith(f"{INDICATOR_PREFIX}{name}_")
    }
    right_union = reduce(or_, (right for _, right in splits.values()), 0)
    return pa.array(list(splits), pa.string()), [
        *(left | (right_union ^ right) for left, right in splits.values()),
        right_union,
    ]


def _build_numeric_masks(name: str, cuts: _SplitMasks) -> tuple[np.ndarray, list[int]]:
    """Return a numeric feature's sorted split thresholds, and an unreachable-leaf mask for each bin they define."""
    thresholds = sorted(
        threshold
        for feature, threshold in cuts
        if feature == numeric_feature_name(name)
    )
    left, right = (
        [cuts[numeric_feature_name(name), threshold][side] for threshold in thresholds]
        for side in (0, 1)
    )
    return np.array(thresholds), [
        reduce(or_, left[:bin_index] + right[bin_index:], 0)
        for bin_index in range(len(thresholds) + 1)
    ]
