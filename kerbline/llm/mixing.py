"""Block-level mixing of data sources to target weights, implemented entirely in Spark SQL.

1. Concatenate each source's words and split them into fixed-length blocks.
2. For each output shard, sample the number of slots allocated to each source.
3. Map a source's n-th slot to a block using a pseudorandom permutation of its block indexes, reshuffled every epoch.
4. Join the slots to the blocks on the block index.

Only counts are shuffled until the last step, and no step collects an entire source into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lit, row_number, xxhash64

from kerbline.functions.expressions import double, case_when, let, named, text
from kerbline.llm.documents import ROW_KEY, join_results
from kerbline.operators.joins import LookupTable
from kerbline.operators.ordering import add_row_numbers, with_running_sums
from kerbline.sources.scratch import spill

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = rf"{WORD}[\x20\x09-\x0D]*"
# Non-null key that sorts sources by code point, with the null source last.
SOURCE_KEY = "coalesce(concat('+', source), '-')"
SOURCED_ROW_KEY = (
    f"named_struct('row', {ROW_KEY}, 'source_hash', xxhash64({SOURCE_KEY}))"
)
PERMUTATION_ROUNDS = 24


def permute_index(index: str, size: str, key: str) -> str:
    """Return a SQL expression mapping ``index`` through a permutation of 0 to ``size - 1`` seeded by the hash ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and supports any size.
    """
    partner = f"pmod(pmod(xxhash64({key}, turn), {size}) - at, {size})"
    swap = f"IF(xxhash64({key}, turn, greatest(at, {partner})) < 0, {partner}, at)"
    return f"aggregate(sequence(1, {PERMUTATION_ROUNDS}), CAST({index} AS BIGINT), (at, turn) -> {swap})"


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix. ``sources``, ``layout`` and ``slots`` share the ``source_key`` join key.

    ``sources`` holds each source's ``source_size``, ``weight`` and ``target``. ``layout`` holds each document's
    ``size`` and its ``start`` word offset within its source. ``slots`` holds the ``block``, ``epoch``, number of
    ``words`` and output ``shard`` for each ``draw`` from a source.
    """

    docs: DataFrame
    sources: LookupTable
    layout: DataFrame
    slots: LookupTable
    block_words: int

    def pieces(self) -> DataFrame:
        """Return the document spans sampled by each slot, as ``taken`` words starting at ``first_word``.

        A document's unsampled blocks each get a row with a null ``shard`` and ``taken`` set to 0.
        """
        width = self.block_words
        blocks = (
            f"sequence(start div {width}, (start + greatest(size, 1) - 1) div {width})"
        )
        joined = self.slots.join(
            self.layout.selectExpr("*", f"explode({blocks}) AS block"),
            ["source_key", "block"],
        )
        start = f"greatest(start, block * {width})"
        end = f"least(start + size, block * {width} + coalesce(words, 0))"
        return joined.selectExpr(
            "*",
            f"{start} - start AS first_word",
            f"greatest({end} - {start}, 0) AS taken",
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        per_row = (
            self.pieces().groupBy(*self.layout.columns).agg(*named(taken="sum(taken)"))
        )
        with_targets = self.sources.join(per_row, "source_key")
        return with_targets.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return each document once per epoch that samples it, trimmed to the sampled words if only partly used."""
        grouped = (
            self.pieces().filter("taken > 0").groupBy(*self.layout.columns, "epoch")
        )
        partial_spans = "IF(sum(taken) < size, sort_array(collect_list(struct(first_word, taken))), NULL)"
        usages = grouped.agg(*named(parts=partial_spans))
        joined, usage_col = self._with_documents(
            usages.selectExpr("row_key", "named_struct('parts', parts) AS use")
        )
        bindings = {"words": f"regexp_extract_all(text, r'{WORD_AND_SPACE}', 0)"}
        sampled_words = f"flatten(transform({usage_col}.parts, part -> slice(words, part.first_word + 1, part.taken)))"
        trimmed = let(bindings, f"concat_ws('', {sampled_words})")
        return joined.withColumn(
            "text", expr(f"IF({usage_col}.parts IS NULL, text, {trimmed})")
        ).drop(usage_col)

    def blocks(self) -> DataFrame:
        """Return the mix in training order: ``source``, ``doc_ids`` and ``words`` for each ``shard`` and ``slot``."""
        span = "struct(shard, source_key, draw, start, first_word, taken) AS use"
        joined, usage_col = self._with_documents(
            self.pieces().filter("taken > 0").selectExpr("row_key", span)
        )
        words = f"slice(regexp_extract_all(text, r'{WORD}', 0), {usage_col}.first_word + 1, {usage_col}.taken) AS words"
        spans = joined.selectExpr(f"{usage_col}.*", "source", "doc_id", words)
        spans = spans.groupBy("shard", "source_key", "source", "draw")
        assembled = spans.agg(
            *named(parts="sort_array(collect_list(struct(start, doc_id, words)))")
        )
        window = Window.partitionBy("shard").orderBy(
            xxhash64("source_key", "draw"), "source_key", "draw"
        )
        return assembled.withColumn("slot", row_number().over(window) - 1).selectExpr(
            "shard",
            "slot",
            "source",
            "parts.doc_id AS doc_ids",
            "flatten(parts.words) AS words",
        )

    def _with_documents(self, usages: DataFrame) -> tuple[DataFrame, str]:
        """Join documents to their usages, deduplicating repeated rows first. Also return the usage column's name."""
        docs = self.docs
        duplicates = LookupTable.spilled(
            self.layout.filter("copy = 1").selectExpr("row_key", "true AS finding")
        )
        if not duplicates.is_empty:
            joined, is_duplicate = join_results(docs, duplicates, SOURCED_ROW_KEY)
            deduplicated = joined.filter(is_duplicate).dropDuplicates(
                ["doc_id", "text", "source"]
            )
            docs = (
                joined.filter(f"{is_duplicate} IS NULL")
                .union(deduplicated)
                .drop(is_duplicate)
            )
        joined, usage_col = join_results(
            docs,
            LookupTable.spilled(usages.selectExpr("row_key", "use AS finding")),
            SOURCED_ROW_KEY,
        )
        return joined.filter(f"{usage_col} IS NOT NULL"), usage_col


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus word count, allocated across ``source`` values by weight.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned round-robin
    to the sources in name order. Each source is read at most ``max_epochs`` times, and any shortfall is redistributed.
    A source's last slot is truncated to meet its target to the nearest word. The result depends only on the input rows
    and the seed.

    A null source is treated as a separate source and sorts last. Null or blank text has no words and is never sampled.
    Null ids are treated like any other id, every duplicate row counts, and empty input produces an empty mix.
    """
    word_count = f"CAST(coalesce(regexp_count(text, r'{WORD}'), 0) AS BIGINT)"
    sizes = spill(
        docs.selectExpr(
            "doc_id", f"{SOURCED_ROW_KEY} AS row_key", "source", f"{word_count} AS size"
        )
    )
    sources = sizes.groupBy("source", *named(source_key=SOURCE_KEY)).agg(
        *named(source_size="sum(size)")
    )
    sources = _with_targets(_with_weights(sources, weights), budget_share, max_epochs)
    sources = LookupTable.of_stored(
        sources.selectExpr("*", "CAST(round(target) AS BIGINT) AS quota")
    )
    draws = _schedule_draws(sources.table, block_words, shard_blocks, seed)
    draws = sources.select("source_key", "source_size", "quota").join(
        draws, "source_key"
    )
    slots = _with_blocks(draws, block_words, seed)
    return MixPlan(
        docs,
        sources,
        _build_layout(sizes, seed),
        LookupTable.spilled(slots),
        block_words,
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("Give at least one weight, and no negative one.")
    if isinstance(weights, Mapping):
        weight = case_when(
            {
                f"source <=> {text(name)}": double(value)
                for name, value in weights.items()
            },
            "0D",
        )
        return spill(sources.selectExpr("*", f"{weight} AS weight"))
    numbered, _ = add_row_numbers(spill(sources), ["source_key"], "place")
    weight = (
        f"array({', '.join(map(double, weights))})[int((place - 1) % {len(weights)})]"
    )
    return numbered.selectExpr("*", f"{weight} AS weight").drop("place")


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources fill the budget."""
    cap, level = f"{max_epochs} * source_size", 0.0
    while True:
        is_capped = f"weight > 0 AND {cap} <= {double(level)} * weight"
        remaining_budget = f"{double(budget_share)} * sum(source_size) - sum(IF({is_capped}, {cap}, 0))"
        next_level = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.selectExpr(
                "*", f"least(CAST({cap} AS DOUBLE), {double(level)} * weight) AS target"
            )
        level = next_level


def _build_layout(sizes: DataFrame, seed: int) -> DataFrame:
    """Assign word offsets to each source's documents in random order. Duplicates are adjacent, as ``copy`` 0, 1, ..."""
    distinct = sizes.groupBy(
        "doc_id", "row_key", expr(SOURCE_KEY).alias("source_key"), "size"
    ).count()
    order = [xxhash64(lit(seed), "row_key"), "row_key"]
    with_offsets = with_running_sums(
        distinct, ["source_key"], order, end="size * count"
    )
    return _explode_range(with_offsets, "count", "copy").selectExpr(
        "doc_id",
        "row_key",
        "copy",
        "source_key",
        "size",
        "end - (count - copy) * size AS start",
    )


def _schedule_draws(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each source's draws to shards and number them in shard order.

    Slots sample their source without replacement from a pool with one entry per required block. A shard's counts are
    therefore multinomial in proportion to the targets, conditioned on every source meeting its overall target.
    """
    full_epoch_blocks = f"quota div source_size * ceil(source_size / {block_words})"
    required = sources.filter("quota > 0").selectExpr(
        "source_key",
        f"{full_epoch_blocks} + ceil(quota % source_size / {block_words}) AS blocks",
    )
    bundles = _explode_range(
        required, f"ceil(blocks / {shard_blocks})", "bundle"
    ).repartition("source_key", "bundle")
    pool = _explode_range(
        bundles, f"least({shard_blocks}, blocks - bundle * {shard_blocks})", "ticket"
    )
    key_cols = ["source_key", "bundle", "ticket"]
    shuffled, _ = add_row_numbers(
        pool.select(key_cols), [xxhash64(lit(seed), *key_cols), *key_cols], "slot"
    )
    counts = shuffled.groupBy(
        "source_key", expr(f"(slot - 1) div {shard_blocks}").alias("shard")
    ).count()
    numbered = _explode_range(
        with_running_sums(counts, ["source_key"], ["shard"], end="count"),
        "count",
        "place",
    )
    return numbered.selectExpr("source_key", "shard", "end - count + place AS draw")


def _with_blocks(draws: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Map each draw to a block. Each epoch permutes the source's full blocks and places any partial block last."""
    blocks_per_epoch = f"ceil(source_size / {block_words})"
    full_blocks = f"source_size div {block_words}"
    with_epochs = draws.selectExpr(
        "*",
        f"draw div {blocks_per_epoch} AS epoch",
        f"draw % {blocks_per_epoch} AS step",
    )
    keyed = with_epochs.selectExpr(
        "*",
        f"xxhash64({seed}L, source_key, epoch) AS key",
        f"{full_blocks} AS full_blocks",
    )
    remaining_words = (
        f"least(source_size, quota - epoch * source_size) - step * {block_words}"
    )
    return keyed.selectExpr(
        "source_key",
        "shard",
        "draw",
        "epoch",
        f"IF(step < full_blocks, {permute_index('step', 'full_blocks', 'key')}, step) AS block",
        f"least({block_words}, {remaining_words}) AS words",
    )


def _explode_range(df: DataFrame, count_expr: str, output_col: str) -> DataFrame:
    return df.selectExpr(
        "*", f"explode(sequence(0L, {count_expr} - 1)) AS {output_col}"
    )
