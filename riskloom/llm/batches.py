"""Vectorized Arrow and NumPy helpers for processing batches of text inside a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

# Kernels use tens of bytes of memory per byte of text. This slice size keeps the working set small and in cache.
_SLICE_BYTES = 2**18
# The increment and the two multipliers of SplitMix64.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class TokenBatch(NamedTuple):
    """Dictionary-encoded tokens in order: `ids` indexes into `distinct`, and `rows` gives each token's source row."""

    ids: np.ndarray
    rows: np.ndarray
    distinct: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is deterministic across tasks."""
        encoded = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )[self.ids]


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, slice_bytes: int = _SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap a kernel as an Arrow UDF. The kernel takes Arrow arrays, texts first, and returns one value per row."""

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch.field(0), slice_bytes):
                yield kernel(*batch[row_slice].flatten())

    return lambda *columns: apply_kernel(
        struct(*[col.alias(str(i)) for i, col in enumerate(columns)])
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of whole texts. Each slice holds at most `slice_bytes`, excluding its first text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64)
        // slice_bytes
    )
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
        )
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(
    values: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must already be sorted by `row_indices`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def dictionary_encode_tokens(token_lists: pa.ListArray) -> TokenBatch:
    """Dictionary-encode lists of tokens, dropping tokens that are empty or only ASCII whitespace."""
    encoded = token_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[ids]
    return TokenBatch(
        ids[non_blank],
        pc.list_parent_indices(token_lists).to_numpy()[non_blank],
        encoded.dictionary,
    )


def split_words(texts: pa.Array) -> TokenBatch:
    """Split texts into words on ASCII whitespace."""
    return dictionary_encode_tokens(pc.ascii_split_whitespace(texts))


def to_padded_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides, and return the code points and the row index of each."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        f" {'  '.join(strings)} ".encode("utf-32-le"), np.uint32
    )
    return code_points, np.repeat(
        np.arange(len(strings), dtype=np.int32), [len(text) + 2 for text in strings]
    )


def ngram_hashes(
    symbols: np.ndarray, row_indices: np.ndarray, orders: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order n, yield the hashes of all n-grams within a row, and a mask of their end positions.

    The high bits of each hash are the best mixed. Order 0 yields the empty n-gram at every position.
    """
    hashes = np.zeros(len(symbols), np.uint64)
    for order in range(orders.stop):
        if order:
            hashes = np.roll(hashes, 1)
            hashes ^= hashes >> np.uint64(32)
            hashes += symbols
            hashes *= _GOLDEN
        if order in orders:
            end_mask = np.ones(len(row_indices), bool)
            if order > 1:
                end_mask[: order - 1] = False
                end_mask[order - 1 :] = (
                    row_indices[order - 1 :] == row_indices[: 1 - order]
                )
            yield hashes[end_mask], end_mask


def splitmix64(seeds: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
    """Return the SplitMix64 output at index `steps` for each seed. The function is stateless."""
    bits = (
        seeds.astype(np.uint64)
        + (np.atleast_1d(steps).astype(np.uint64) + np.uint64(1)) * _GOLDEN
    )
    bits = (bits ^ (bits >> np.uint64(30))) * _MIX_1
    bits = (bits ^ (bits >> np.uint64(27))) * _MIX_2
    return bits ^ (bits >> np.uint64(31))
