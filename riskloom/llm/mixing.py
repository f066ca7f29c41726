"""Mix sources according to target weights, producing shuffled shards of fixed-length blocks.

1. Each source's documents are concatenated in pseudorandom order, and the stream is split into blocks.
2. For each output shard, the number of slots per source is sampled from a multinomial distribution.
3. The n-th slot of a source maps to one of its blocks through a pseudorandom permutation that changes each epoch.
4. Slots are joined to blocks by index.

Tokens are delimited by ASCII whitespace. Only sizes and indices are shuffled until the text is requested. All
randomness is derived from the seed, so task retries are deterministic.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.batches import splitmix64
from riskloom.llm.documents import (
    ROW_KEY,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    deduplicate_by_row_key,
    row_key,
    unwrap_documents,
)
from riskloom.llm.repeats import salt_duplicates
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import create_literal_df
from riskloom.operators.slicing import get_shuffle_partitions
from riskloom.sources.workspace import stage

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Per-source settings are sent to every task, so the number of sources must be bounded.
_MAX_SOURCES = 100_000
# Offsets are computed in this many stripes (range buckets) per shuffle partition, to avoid skew from large sources.
_STRIPES_PER_PARTITION = 8
# Slots are allocated top-down through a tree with this fan-out, so a task needs few draws to get a shard's counts.
_FAN_OUT = 64
_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing `docs`.

    `packed` holds each row's `start` offset in its source's stream. `spans` has one row per document span in
    an output block: `shard`, `slot`, `epoch`, `doc_id`, `first_word` (offset in the document) and `n_words`.
    """

    docs: DataFrame
    packed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size`, sampled word count (`taken`), and its source's `source_size` and `target`."""
        join_keys = ["number", "start", "size"]
        sampled_counts = self.spans.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        joined = self.packed.join(sampled_counts, join_keys, "left")
        return joined.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return one row per output block: `shard`, `slot` within the shard, `source` and `words`."""
        span_list = collect_list(
            struct("shard", "slot", "source", "start", "first_word", "n_words")
        ).alias("spans")
        joined = self._with_documents(
            self.spans.groupBy(*ROW_KEY, "start").agg(span_list)
        )
        tokenized = joined.select(
            regexp_extract_all("document.text", lit(WORD_PATTERN), 0).alias("words"),
            "spans",
        )
        spans = tokenized.select("words", inline("spans"))
        sliced = spans.withColumn(
            "words", expr("slice(words, first_word + 1, n_words)")
        )
        ordered_spans = sort_array(collect_list(struct("start", "words")))
        return sliced.groupBy("shard", "slot", "source").agg(
            flatten(ordered_spans["words"]).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mix with the columns of `docs`, with one row per document and epoch that samples from it.

        The text is unchanged if the epoch samples the whole document; otherwise it holds only the sampled spans.
        """
        samples = self.spans.groupBy(*ROW_KEY, "start", "size", "epoch").agg(
            sort_array(collect_list(struct("first_word", "n_words"))).alias("spans"),
            F.sum("n_words").alias("taken"),
        )
        # Wrap the words in a single-element array so Spark tokenizes the text once rather than once per span.
        spaced_words = array(
            regexp_extract_all(
                "document.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            )
        )
        span_words = transform(
            spaced_words,
            lambda words: transform(
                "spans",
                lambda span: F.slice(words, span["first_word"] + 1, span["n_words"]),
            ),
        )
        partial_text = array_join(flatten(span_words[0]), "")
        text = when(col("taken") == col("size"), col("document.text")).otherwise(
            partial_text
        )
        return unwrap_documents(self._with_documents(samples), {"text": text})

    def _with_documents(self, samples: DataFrame) -> DataFrame:
        """Join each row to its `document`. Duplicate rows share a key, so salt the join by their distinct `start`."""
        return lookup_join(
            stage(samples),
            deduplicate_by_row_key(self.docs),
            ROW_KEY,
            "inner",
            spread_by="start",
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 4,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the total word count of `docs`, split across `source` values by `weights`.

    `weights` is a mapping, or a function that builds one from the sources (in code point order, nulls last).
    Null is treated as a regular source, and sources without a weight are excluded. Each source is capped at
    `max_epochs` times its size, and the excess is redistributed to the others by weight. Each source contributes
    its target, rounded to a whole word.

    Each block has `block_words` words, except the last of a source's epoch, and each shard has `shard_blocks`
    blocks, except the last. Null and empty texts have size 0 and are never sampled. Duplicate rows and ids are
    treated as separate documents.
    """
    if min(block_words, shard_blocks) < 1 or min(share, max_epochs, seed) < 0:
        raise ValueError(
            "Blocks and shards must not be empty, and share, max_epochs and seed not negative"
        )
    spark = docs.sparkSession
    doc_sizes = stage(
        docs.select(
            "doc_id",
            *row_key(docs),
            make_valid_utf8(col("source").cast("string")).alias("source"),
            coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
            .cast("bigint")
            .alias("size"),
        )
    )
    sizes = _collect_source_sizes(doc_sizes)
    targets = compute_source_targets(
        sizes, weights(list(sizes)) if callable(weights) else weights, share, max_epochs
    )
    source_rows = [
        {
            "name": source,
            "number": source_id,
            "source_size": size,
            "target": targets[source],
        }
        for source_id, (source, size) in enumerate(sizes.items())
    ]
    sources = create_literal_df(
        spark, source_rows, "name string, number int, source_size bigint, target double"
    )
    enriched = doc_sizes.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    ).drop("name")
    packed = stage(_packed(salt_duplicates(enriched), seed))

    budgets = [
        math.floor(min(target + 0.5, max_epochs * sizes[source]))
        for source, target in targets.items()
    ]
    slots = _assign_slots(
        spark, list(sizes.values()), budgets, block_words, shard_blocks, seed
    )
    block_index = expr(
        f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}))"
    )
    doc_blocks = packed.filter("size > 0").withColumn("block", block_index)
    span_start = greatest("start", col("block") * block_words)
    span_end = least(
        col("start") + col("size"), col("block") * block_words + col("length")
    )
    spans = doc_blocks.join(slots, ["number", "block"]).withColumns(
        {
            "first_word": (span_start - col("start")).cast("int"),
            "n_words": (span_end - span_start).cast("int"),
        }
    )
    return MixPlan(docs, packed, spans.filter("n_words > 0"))


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    share: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate words by weight. Capped sources are processed first, so one pass redistributes all the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    words_left = Fraction(share) * sum(sizes.values())
    weight_left = sum(active_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source, weight in sorted(
        active_weights.items(), key=lambda item: sizes[item[0]] / item[1]
    ):
        target = min(
            words_left * weight / weight_left, Fraction(max_epochs) * sizes[source]
        )
        targets[source], words_left, weight_left = (
            float(target),
            words_left - target,
            weight_left - weight,
        )
    return targets


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of `range(size)`, without materializing it.

    Uses a Feistel network over a power-of-four domain, with cycle walking for results that fall out of range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        high = values[pending] >> bits
        low = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            high, low = (
                low,
                high ^ splitmix64(splitmix64(keys[pending], round_index), low) & mask,
            )
        values[pending] = high << bits | low
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).orderBy(asc_nulls_last("source"))
    )
    sizes = dict(totals.limit(_MAX_SOURCES + 1).collect())
    if len(sizes) > _MAX_SOURCES:
        raise ValueError(
            f"A mix can have at most {_MAX_SOURCES} sources; group them more coarsely"
        )
    return sizes


def _packed(df: DataFrame, seed: int) -> DataFrame:
    """Add `start`, each row's word offset in its source. Stripes are sort key ranges, so they do not affect it."""
    stripe_bits = (
        _STRIPES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    sort_key = xxhash64(lit(seed), "doc_key", "repeat")
    striped = df.withColumn("stripe", shiftright(sort_key, 64 - stripe_bits))
    stripe_offset = F.sum("words").over(
        Window.partitionBy("number").orderBy("stripe")
    ) - col("words")
    stripe_sizes = striped.groupBy("number", "stripe").agg(F.sum("size").alias("words"))
    offsets = stripe_sizes.select("number", "stripe", stripe_offset.alias("start"))
    stripe_window = Window.partitionBy("number", "stripe").orderBy(sort_key, "row_key")
    row_offset = F.sum("size").over(
        stripe_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    return (
        striped.join(offsets, ["number", "stripe"])
        .withColumn("start", col("start") + row_offset)
        .drop("stripe")
    )


def _assign_slots(
    spark: SparkSession,
    sizes: Sequence[int],
    budgets: Sequence[int],
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign each `slot` of each `shard` a source id (`number`), an `epoch`, a `block` and a `length` in words.

    Each epoch reads a source's full blocks in permuted order, followed by its trailing partial block. The last
    epoch stops, possibly mid-block, once the source reaches its word count in `budgets`.
    """
    sizes, budgets = np.maximum(np.array(sizes, np.int64), 1), np.array(
        budgets, np.int64
    )
    blocks_per_epoch = -(-sizes // block_words)
    full_blocks = sizes // block_words
    quotas = budgets // sizes * blocks_per_epoch - (-(budgets % sizes) // block_words)

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_allocation = _make_shard_allocator(quotas, shard_blocks, seed)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            counts, offsets = get_allocation(shard)
            source_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
            ordinal = (
                np.arange(len(source_ids))
                + (offsets + counts - np.cumsum(counts))[source_ids]
            )
            epoch, index = np.divmod(ordinal, blocks_per_epoch[source_ids])
            words_left = (
                np.minimum(
                    sizes[source_ids], budgets[source_ids] - epoch * sizes[source_ids]
                )
                - index * block_words
            )
            keys = splitmix64(splitmix64(np.array([seed]), source_ids), epoch)
            block = index.copy()
            is_full = index < full_blocks[source_ids]
            block[is_full] = permute_indices(
                index[is_full], full_blocks[source_ids][is_full], keys[is_full]
            )
            slot = np.random.default_rng([seed, 0, shard]).permutation(len(source_ids))
            columns = [
                np.full(len(slot), shard),
                slot,
                source_ids,
                epoch,
                block,
                np.minimum(words_left, block_words),
            ]
            yield pa.record_batch(
                columns, ["shard", "slot", "number", "epoch", "block", "length"]
            )

    shards = spark.range(-(-int(quotas.sum()) // shard_blocks))
    return shards.mapInArrow(
        generate_slots,
        "shard bigint, slot bigint, number int, epoch bigint, block bigint, length bigint",
    )


def _make_shard_allocator(
    quotas: np.ndarray, shard_blocks: int, seed: int
) -> Callable[[int], tuple[np.ndarray, np.ndarray]]:
    """Return a function mapping a shard to its per-source slot counts and the totals of all preceding shards.

    Sampling probabilities are proportional to each source's remaining quota, so the shards sum to the quotas.
    """

    @lru_cache(maxsize=8)
    def allocate_children(
        node_size: int, parent_index: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        parent_size = node_size * _FAN_OUT
        remaining, offsets = (
            (quotas, 0 * quotas)
            if parent_size >= quotas.sum()
            else get_allocation(parent_index, parent_size)
        )
        rng = np.random.default_rng([seed, node_size, parent_index])
        allocations = []
        while remaining.any():
            counts = 0 * remaining
            while shortfall := min(node_size, remaining.sum()) - counts.sum():
                capacity = remaining - counts
                counts += np.minimum(
                    rng.multinomial(shortfall, capacity / capacity.sum()), capacity
                )
            allocations.append((counts, offsets))
            remaining = remaining - counts
            offsets = offsets + counts
        return allocations

    def get_allocation(
        node_index: int, node_size: int = shard_blocks
    ) -> tuple[np.ndarray, np.ndarray]:
        return allocate_children(node_size, node_index // _FAN_OUT)[
            node_index % _FAN_OUT
        ]

    return get_allocation
