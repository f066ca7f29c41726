"""Score documents with Stupid Backoff (Brants et al., EMNLP 2007) by joining n-grams to their counts.

1. Documents are hash-partitioned into blocks, and each block is exploded into its distinct n-grams and their
   counts. A block emits each n-gram once regardless of its frequency, so there are no hot keys.
2. The n-grams of each order are partitioned by hash. Each partition aggregates its part of the count table and
   joins it to the n-grams of every block.
3. The joined counts are shuffled back to their blocks, which back off where a count is 0 and sum the scores per
   document.

No n-gram is pruned, and no table has to fit on one machine. To avoid shuffling billions of tiny rows, the n-grams
that a block sends to a partition are packed into a compressed array in a single row. To keep these arrays large as
the number of blocks grows, each block writes to a bounded number of partitions; beyond that limit, groups of
blocks are merged and repartitioned. N-grams are identified by 64-bit hashes.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, pmod, xxhash64

from riskloom.llm.batches import (
    ngram_hashes,
    split_words,
    iter_text_slices,
    make_text_udf,
)
from riskloom.llm.documents import sanitized_text
from riskloom.llm.repeats import salt_duplicates
from riskloom.operators.reshape import stack

_EXPLODED_SCHEMA = (
    "n int, bucket int, block int, asks boolean, ngrams binary, counts binary"
)
_JOINED_SCHEMA = "n int, bucket int, block int, counts binary"
# Per-row overhead added to the text size when sizing blocks.
_ROW_BYTES = 32
# Translation table that maps every non-alphanumeric ASCII character to a space.
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def score_with_backoff(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 8 * 2**20,
    fan_out: int = 8192,
) -> DataFrame:
    """Score each row of `docs` using n-gram counts from `corpus`, or leave-one-out counts from `docs` if omitted.

    Text is lowercased and tokenized on ASCII whitespace and punctuation. A word's score is the count of the longest
    n-gram ending in it divided by the count of that n-gram's context. An unseen n-gram backs off to the next lower
    order, multiplying the score by `backoff` each time. Unseen unigrams back off to 1 / (1 + total words counted).
    The first words of a text start from the highest order available to them, with no penalty.

    Returns `doc_id`, `n_words`, `n_backoffs`, `log10_score` summed over the words, and `perplexity`, which is
    10 ** (-log10_score / n_words). Null and empty texts have no words, a score of 0 and a null perplexity.
    Each input row produces one output row regardless of its `doc_id`; duplicate rows contribute to each other's
    counts. Other columns are ignored. A task holds about `block_bytes` of text, or a single longer text, and writes
    to at most `fan_out` partitions. Neither setting affects the result.
    """
    if order < 1 or fan_out < 2 or not 0 < backoff <= 1:
        raise ValueError(
            "order must be at least 1, fan_out at least 2, and backoff above 0 and at most 1"
        )
    blocks, n_blocks = _assign_blocks(docs, block_bytes)
    if leave_one_out := corpus is None:
        exploded = _explode_ngrams(blocks, order, min(n_blocks, fan_out))
    else:
        ref_blocks, n_ref_blocks = _assign_blocks(corpus, block_bytes)
        ref_blocks, n_blocks = (
            ref_blocks.withColumn("block", col("block") + n_blocks),
            n_blocks + n_ref_blocks,
        )
        query_ngrams, ref_ngrams = (
            _explode_ngrams(df, order, min(n_blocks, fan_out))
            for df in (blocks, ref_blocks)
        )
        exploded = stack(
            query_ngrams.drop("counts"), ref_ngrams.withColumn("asks", lit(False))
        )
    joined = _join_ngram_counts(exploded, n_blocks, min(n_blocks, fan_out), fan_out)

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(block, counts, order, backoff, leave_one_out)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    output_schema = (
        f"doc_id {id_type}, n_words bigint, n_backoffs bigint, log10_score double"
    )
    scored = (
        blocks.groupBy("block")
        .cogroup(joined.groupBy("block"))
        .applyInArrow(score, output_schema)
    )
    return scored.withColumn(
        "perplexity", expr("pow(10, -try_divide(log10_score, n_words))")
    )


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return each document's compressed `words` and content-derived `block` ID, plus the number of blocks."""
    size = docs.select(
        F.sum(coalesce(octet_length("text"), lit(0)).cast("bigint") + _ROW_BYTES)
    ).first()[0]
    n_blocks = math.ceil((size or 1) / block_bytes)
    block_id = coalesce(
        pmod(xxhash64("doc_id", "text", "repeat"), n_blocks).cast("int"), lit(0)
    )
    words = make_text_udf(_compress_words, "binary")(sanitized_text())
    salted = salt_duplicates(docs.select("doc_id", "text"))
    return (
        salted.select(block_id.alias("block"), "doc_id", words.alias("words")),
        n_blocks,
    )


def _explode_ngrams(blocks: DataFrame, order: int, n_buckets: int) -> DataFrame:
    """Count the distinct n-grams in each block. Order 0 has a single n-gram, whose count is the number of words."""

    def explode(block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        hashes_by_order = ngram_hashes(*_words(block), range(order + 1))
        tables = (
            np.unique(hashes, return_counts=True) for hashes, _ in hashes_by_order
        )
        return pa.concat_tables(
            [
                _partition_ngrams(n, block_id, True, *table, n_buckets)
                for n, table in enumerate(tables)
            ]
        )

    return blocks.groupBy("block").applyInArrow(explode, _EXPLODED_SCHEMA)


def _partition_ngrams(
    n: int,
    block_id: int,
    is_query: bool,
    ngrams: np.ndarray,
    counts: np.ndarray,
    n_buckets: int,
) -> pa.Table:
    """Range-partition sorted n-gram hashes into buckets, with one packed row per non-empty bucket."""
    bucket_ids = (
        (ngrams >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    ).astype(np.int32)
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    deltas = (
        np.diff(chunk, prepend=np.uint64(0)) for chunk in np.split(ngrams, starts)[1:]
    )
    return pa.table(
        {
            "n": np.full(len(starts), n, np.int32),
            "bucket": bucket_ids[starts],
            "block": np.full(len(starts), block_id, np.int32),
            "asks": np.full(len(starts), is_query),
            "ngrams": pa.array(list(map(_pack, deltas)), pa.binary()),
            "counts": pa.array(
                list(map(_pack, np.split(counts, starts)[1:])), pa.binary()
            ),
        }
    )


def _join_ngram_counts(
    exploded: DataFrame, n_blocks: int, n_buckets: int, fan_out: int
) -> DataFrame:
    """For each query row (`asks` is true), return the counts of its n-grams summed over all rows."""
    if n_blocks <= fan_out:
        return exploded.groupBy("n", "bucket").applyInArrow(
            _count_and_join, _JOINED_SCHEMA
        )
    n_groups = math.ceil(n_blocks / fan_out)
    n_splits = min(n_groups, fan_out)

    def merge_blocks(rows: pa.Table) -> pa.Table:
        ngrams, counts, _ = _build_count_table(rows)
        is_query = pc.any(rows["asks"]).as_py()
        return _partition_ngrams(
            rows["n"][0].as_py(),
            rows["merged"][0].as_py(),
            is_query,
            ngrams,
            counts,
            n_buckets * n_splits,
        )

    def scatter_counts(rows: pa.Table, totals: pa.Table) -> pa.Table:
        return _lookup_counts(
            rows, _build_count_table(rows)[2], _unpack_ordered_counts(totals)
        )

    grouped = exploded.withColumn("merged", col("block") % n_groups).groupBy(
        "n", "bucket", "merged"
    )
    group_counts = _join_ngram_counts(
        grouped.applyInArrow(merge_blocks, _EXPLODED_SCHEMA),
        n_groups,
        n_buckets * n_splits,
        fan_out,
    )
    by_parent = group_counts.selectExpr(
        "*", f"int(bucket DIV {n_splits}) AS parent"
    ).groupBy("n", "parent", "block")
    return grouped.cogroup(by_parent).applyInArrow(scatter_counts, _JOINED_SCHEMA)


def _count_and_join(partition: pa.Table) -> pa.Table:
    _, counts, indices_by_row = _build_count_table(partition)
    return _lookup_counts(partition, indices_by_row, counts)


def _build_count_table(
    rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct n-grams, their total counts, and each row's indices into those arrays."""
    ngrams_by_row = [
        np.cumsum(_unpack(deltas), dtype=np.uint64)
        for deltas in rows["ngrams"].to_pylist()
    ]
    ngrams, indices = np.unique(np.concatenate(ngrams_by_row), return_inverse=True)
    indices_by_row = np.split(
        indices, np.cumsum([len(chunk) for chunk in ngrams_by_row[:-1]], dtype=np.int64)
    )
    totals = np.zeros(len(ngrams), np.uint64)
    for indices, counts in zip(indices_by_row, rows["counts"].to_pylist()):
        if counts is not None:
            totals[indices] += _unpack(counts)
    return ngrams, totals, indices_by_row


def _lookup_counts(
    rows: pa.Table, indices_by_row: list[np.ndarray], counts: np.ndarray
) -> pa.Table:
    query_rows = np.flatnonzero(rows["asks"].to_numpy())
    packed_counts = pa.array(
        [_pack(counts[indices_by_row[row]]) for row in query_rows], pa.binary()
    )
    return (
        rows.select(["n", "bucket", "block"])
        .take(query_rows)
        .append_column("counts", packed_counts)
    )


def _unpack_ordered_counts(joined: pa.Table) -> np.ndarray:
    """Unpack the joined counts for one block or merged group, aligned with its sorted n-grams."""
    return np.concatenate(
        [
            np.zeros(0, np.uint64),
            *map(_unpack, joined.sort_by("bucket")["counts"].to_pylist()),
        ]
    )


def _score_block(
    block: pa.Table, joined: pa.Table, order: int, backoff: float, leave_one_out: bool
) -> pa.Table:
    words, rows = _words(block)
    ratios = np.ones(len(words))
    backoffs = np.zeros(len(words), np.int16)
    prev_counts = None
    for n, (hashes, end_mask) in enumerate(ngram_hashes(words, rows, range(order + 1))):
        counts = np.zeros(len(words), np.int64)
        if len(hashes):
            totals = _unpack_ordered_counts(joined.filter(pc.field("n") == n))
            indices = (
                np.unique(hashes, return_inverse=True)[1]
                if n
                else hashes.view(np.int64)
            )
            counts[end_mask] = totals[indices]
            if leave_one_out:
                doc_ngram_ids = pd.factorize(rows[end_mask] * len(totals) + indices)[0]
                counts[end_mask] -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
        if n == 0:
            ratios /= counts + 1
        else:
            seen = counts > 0
            # The context of an n-gram is the (n - 1)-gram that ends one word earlier.
            np.divide(
                counts,
                np.roll(prev_counts, 1) if n > 1 else prev_counts,
                out=ratios,
                where=seen,
            )
            backoffs += end_mask & ~seen
        prev_counts = counts
    sum_by_doc = partial(np.bincount, rows, minlength=len(block))
    n_backoffs = sum_by_doc(weights=backoffs).astype(np.int64)
    log10_score = sum_by_doc(weights=np.log10(ratios)) + n_backoffs * math.log10(
        backoff
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": sum_by_doc(),
            "n_backoffs": n_backoffs,
            "log10_score": log10_score,
        }
    )


def _compress_words(texts: pa.Array) -> pa.Array:
    """Lowercase the texts, replace punctuation with spaces, and compress them to cut shuffle size by a third."""
    compress = zstandard.ZstdCompressor(level=1).compress
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return pa.array(
        [compress(text.translate(_PUNCTUATION_TO_SPACE)) for text in lowered],
        pa.binary(),
    )


def _words(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every word in a block."""
    texts = pa.array(
        map(zstandard.ZstdDecompressor().decompress, block["words"].to_pylist()),
        pa.string(),
    )
    hashes, rows = [], []
    for text_slice in iter_text_slices(texts):
        words = split_words(texts[text_slice])
        hashes.append(words.hashes())
        rows.append(words.rows + text_slice.start)
    return np.concatenate(hashes), np.concatenate(rows)


def _pack(numbers: np.ndarray) -> bytes:
    """Compress 64-bit integers one byte plane at a time, so that small values compress well."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=numbers.nbytes)
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    packed = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(packed) + compressor.flush()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()
