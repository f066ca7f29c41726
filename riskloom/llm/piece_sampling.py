"""SentencePiece encoding with subword sampling (Kudo, ACL 2018), and lossless decoding.

The possible segmentations of a text form a lattice whose nodes are byte boundaries. Paths are sampled by forward
filtering, backward sampling: the forward pass sums the weights of the paths into each node, and the backward pass
samples pieces from last to first in proportion to those sums. Each path is thus sampled in proportion to its weight.

The forward pass runs once per distinct chunk in a batch, and the backward pass once per occurrence. Both are
vectorized across chunks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from riskloom.functions.values import ColumnOrName, column
from riskloom.llm.batches import (
    TokenBatch,
    to_list_array,
    splitmix64,
    to_struct_array,
    make_text_udf,
)
from riskloom.llm.documents import expand_struct
from riskloom.llm.vocabulary import Vocabulary

# Low enough that byte fallback is sampled only when no piece covers the character.
_BYTE_LOG_WEIGHT = -1e4
_SLICE_BYTES = 2**20
_DECODE_BATCH_ROWS = 256


class _Trie(NamedTuple):
    """A byte trie over the vocabulary.

    `steps` holds transitions encoded as 256 * state + byte, where the transition at index i leads to state i + 1.
    `pieces` maps each state to its piece id, or -1 if it has none.
    """

    steps: pd.Index
    pieces: np.ndarray


class _Lattice(NamedTuple):
    """Concatenated chunk lattices. `pieces[node, k]` is the id of the (k + 1)-byte piece ending at `node`, or -1."""

    first_nodes: np.ndarray
    sizes: np.ndarray
    pieces: np.ndarray


def sample_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    key: ColumnOrName = "doc_id",
) -> DataFrame:
    """Add `piece_ids` (a sampled segmentation), `n_pieces` and `lossless` (whether the ids decode to the text).

    A segmentation is sampled with probability proportional to the product of its piece probabilities, raised to
    `alpha`. At 0 sampling is uniform; large values select the most probable segmentation. BPE models store ranks
    instead of probabilities, so their piece probabilities are derived from Zipf's law.

    Sampling depends only on `seed`, the row's `key` (which may be null) and its text, so it is deterministic
    across reruns, partitionings and duplicate rows. A null text yields null ids and an empty text an empty array;
    both have 0 pieces. Texts are never truncated. All rows and other columns are preserved; existing columns with
    the output names are overwritten. No shuffle is required.
    """
    if not 0 <= alpha <= 100:
        raise ValueError("alpha must be from 0 to 100")
    trie = _build_trie(vocabulary)
    log_weights = _compute_log_weights(vocabulary, alpha)
    surfaces = pa.array(vocabulary.surfaces, pa.binary())

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        chunks = vocabulary.chunks(texts)
        lattice = _build_lattice(chunks.distinct, trie, vocabulary.byte_ids)
        pieces, rows = _sample_backward(
            lattice, _filter_forward(lattice, log_weights), chunks, seeds.to_numpy()
        )
        ids = to_list_array(pieces, rows, len(texts))
        return to_struct_array(
            piece_ids=pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=texts.is_null()
            ),
            n_pieces=ids.value_lengths().cast(pa.int64()),
            lossless=pc.equal(_decode(ids, surfaces), texts.fill_null("")),
        )

    encode_udf = make_text_udf(
        encode, "piece_ids array<int>, n_pieces bigint, lossless boolean", _SLICE_BYTES
    )
    return expand_struct(
        docs, encode_udf(make_valid_utf8("text"), xxhash64(lit(seed), column(key)))
    )


def decode_pieces(
    encoded: DataFrame, vocabulary: Vocabulary, into: str = "text"
) -> DataFrame:
    """Decode `piece_ids` into the text column named by `into`, overwriting it if it exists.

    A null array decodes to null and an empty array to an empty string. Special pieces, null elements and
    out-of-vocabulary ids are skipped. Fallback bytes that are not valid UTF-8 are replaced with U+FFFD.
    """
    surfaces = pa.array(vocabulary.surfaces, pa.binary())

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), _DECODE_BATCH_ROWS):
                yield _decode(ids.slice(start, _DECODE_BATCH_ROWS), surfaces)

    return encoded.withColumn(into, decode("piece_ids"))


def _decode(ids: pa.ListArray, surfaces: pa.Array) -> pa.Array:
    pieces = ids.flatten().fill_null(-1).to_numpy()
    piece_bytes = surfaces.take(
        pa.array(pieces, mask=(pieces < 0) | (pieces >= len(surfaces)))
    ).fill_null(b"")
    offsets = np.append(
        0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    ).astype(np.int32)
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, piece_bytes, mask=ids.is_null()), b""
    ).to_pylist()
    texts = [
        None if text is None else text.removeprefix(b" ").decode(errors="replace")
        for text in joined
    ]
    return pa.array(texts, pa.string())


def _compute_log_weights(vocabulary: Vocabulary, alpha: float) -> np.ndarray:
    """Return log weights indexed by piece id, with a trailing -inf sentinel for id -1 (no piece)."""
    scores = vocabulary.scores[vocabulary.text_ids]
    if (scores == scores.round()).all():
        zipf_weights = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    log_weights = np.full(len(vocabulary.scores) + 1, -np.inf)
    log_weights[vocabulary.byte_ids], log_weights[vocabulary.text_ids] = (
        _BYTE_LOG_WEIGHT,
        alpha * scores,
    )
    return log_weights


def _build_trie(vocabulary: Vocabulary) -> _Trie:
    transitions: dict[int, int] = {}
    piece_by_state = {}
    for piece in vocabulary.text_ids:
        state = 0
        for byte in vocabulary.surfaces[piece]:
            state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
        piece_by_state[state] = piece
    pieces = [piece_by_state.get(state, -1) for state in range(len(transitions) + 1)]
    return _Trie(
        pd.Index(list(transitions), dtype=np.int64), np.array(pieces, np.int32)
    )


def _build_lattice(chunks: pa.Array, trie: _Trie, byte_ids: np.ndarray) -> _Lattice:
    """Traverse the trie from all nodes at once. Chunks are delimited by 0xFF (invalid in UTF-8), which ends a match."""
    sizes = pc.binary_length(chunks).to_numpy()
    data = np.frombuffer(
        b"\xff".join(chunks.to_numpy(zero_copy_only=False)) + b"\xff", np.uint8
    )
    nodes = np.arange(len(data))
    states = np.zeros(len(data), np.int64)
    edges = []
    while len(nodes):
        states = trie.steps.get_indexer(256 * states + data[nodes]) + 1
        active = np.flatnonzero(states)
        nodes, states = nodes[active] + 1, states[active]
        edges.append((nodes, trie.pieces[states]))
    pieces = np.full((len(data), max(len(edges) - 1, 1)), -1, np.int32)
    for length_index, (nodes, matched_pieces) in enumerate(edges[:-1]):
        pieces[nodes, length_index] = matched_pieces
    fallback_positions = np.flatnonzero((pieces[1:, 0] < 0) & (data[:-1] != 0xFF))
    pieces[fallback_positions + 1, 0] = byte_ids[data[fallback_positions]]
    return _Lattice(np.cumsum(sizes + 1) - sizes - 1, sizes, pieces)


def _filter_forward(lattice: _Lattice, log_weights: np.ndarray) -> np.ndarray:
    """Return a CDF where `[node, k]` is the probability that a path into `node` ends in a piece of <= k + 1 bytes."""
    log_sums = np.zeros(len(lattice.pieces))
    cdf = np.ones(lattice.pieces.shape, np.float32)
    size_order = np.argsort(lattice.sizes)
    first_nodes = lattice.first_nodes[size_order]
    sizes = lattice.sizes[size_order]
    piece_lengths = np.arange(1, lattice.pieces.shape[1] + 1)[:, None]
    for step, n_finished in enumerate(
        np.searchsorted(sizes, np.arange(sizes.max(initial=0)), "right").tolist(), 1
    ):
        nodes = first_nodes[n_finished:] + step
        path_scores = log_sums[nodes - piece_lengths[:step]]
        path_scores += log_weights[lattice.pieces[nodes, :step]].T
        max_scores = path_scores.max(axis=0)
        cumulative_weights = np.exp(
            (path_scores - max_scores).astype(np.float32)
        ).cumsum(axis=0)
        log_sums[nodes] = max_scores + np.log(cumulative_weights[-1])
        cdf[nodes, :step] = (cumulative_weights / cumulative_weights[-1]).T
    return cdf


def _sample_backward(
    lattice: _Lattice, cdf: np.ndarray, chunks: TokenBatch, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled piece ids in order and their row indices. Draws depend on the row's seed and byte offset."""
    remaining = lattice.sizes[chunks.ids]
    byte_rows = np.repeat(chunks.rows.astype(np.int32), remaining)
    row_starts = np.searchsorted(byte_rows, np.arange(len(seeds), dtype=np.int32))
    nodes, last_bytes = (
        lattice.first_nodes[chunks.ids] + remaining,
        np.cumsum(remaining) - 1,
    )
    sampled_ids = np.full(len(byte_rows), -1, np.int32)
    while len(nodes):
        rows = byte_rows[last_bytes]
        draws = (
            splitmix64(seeds[rows], last_bytes - row_starts[rows]) >> np.uint64(40)
        ).astype(np.float32) / 2**24
        piece_lengths = (cdf.take(nodes, axis=0) > draws[:, None]).argmax(axis=1) + 1
        sampled_ids[last_bytes] = lattice.pieces[nodes, piece_lengths - 1]
        active = np.flatnonzero(remaining > piece_lengths)
        nodes, last_bytes, remaining = (
            (values - piece_lengths)[active]
            for values in (nodes, last_bytes, remaining)
        )
    piece_ends = np.flatnonzero(sampled_ids >= 0)
    return sampled_ids[piece_ends], byte_rows[piece_ends]
