"""Byte-pair encoding (BPE) token counts, computed with a heap and a linked list without producing token ids."""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from riskloom.llm.batches import make_text_udf
from riskloom.llm.documents import sanitized_text
from riskloom.llm.vocabulary import SPACE_MARK, Vocabulary

# Limits of the per-task token count cache: number of entries and bytes per chunk. The cache is cleared when full.
_REMEMBERED_CHUNKS = 600_000
_REMEMBERED_BYTES = 64
_SLICE_BYTES = 2**21


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 4096
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit`, which flags texts with more than `limit` tokens.

    For a BPE model, `n_tokens` matches the length of SentencePiece's encoding of the full text, excluding BOS and
    EOS tokens. Null and empty texts count as 0. All rows and other columns are preserved; existing columns with
    the output names are overwritten. No shuffle is required.
    """
    ranks = {
        vocabulary.surfaces[piece].decode(): -float(vocabulary.scores[piece])
        for piece in vocabulary.text_ids
    }
    cache: dict[bytes, int] = {}

    def count_chunk_tokens(chunk: bytes) -> int:
        count = count_bpe_tokens(chunk.decode(), ranks)
        if len(cache) >= _REMEMBERED_CHUNKS:
            cache.clear()
        if len(chunk) <= _REMEMBERED_BYTES:
            cache[chunk] = count
        return count

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        chunks = vocabulary.chunks(pc.replace_substring(texts, SPACE_MARK, " "))
        unique_chunks = chunks.distinct.to_numpy(zero_copy_only=False)
        counts = np.array(
            [cache.get(chunk) or count_chunk_tokens(chunk) for chunk in unique_chunks],
            np.int64,
        )
        return pa.array(
            np.bincount(chunks.rows, counts[chunks.ids], len(texts)).astype(np.int64)
        )

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    n_tokens = make_text_udf(count_batch_tokens, "bigint", _SLICE_BYTES)(
        sanitized_text()
    )
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": n_tokens, "over_limit": n_tokens > limit}
    )


def count_bpe_tokens(text: str, ranks: Mapping[str, float]) -> int:
    """Count BPE tokens as initial symbols minus merges. The lowest-ranked pair merges first, leftmost on ties.

    Symbols form a doubly linked list indexed by start offset. A character missing from `ranks` falls back to one
    symbol per byte. Runs in O(n log n) time, so chunks may be of any length.
    """
    n_chars, get_rank = len(text), ranks.get
    next_start = list(range(1, n_chars + 2))
    prev_start = list(range(-1, n_chars))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(n_chars - 1)
        if (rank := get_rank(text[i : i + 2])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        # An entry is stale once either of its symbols has merged with another.
        if next_start[left] != right or next_start[right] != end:
            continue
        next_start[left], next_start[right], prev_start[end] = end, -1, left
        n_merges += 1
        if left and (rank := get_rank(text[prev_start[left] : end])) is not None:
            heappush(heap, (rank, prev_start[left], left, end))
        if (
            end < n_chars
            and (rank := get_rank(text[left : next_start[end]])) is not None
        ):
            heappush(heap, (rank, left, end, next_start[end]))
    return (
        n_chars
        + sum(
            [
                len(character.encode()) - 1
                for character in text
                if character not in ranks
            ]
        )
        - n_merges
    )
