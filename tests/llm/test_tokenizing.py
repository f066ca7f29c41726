"""Test token counts against SentencePiece, and piece sampling for round trips and exact probabilities."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit

from riskloom.llm import queries
from riskloom.llm.piece_sampling import decode_pieces, sample_pieces
from riskloom.llm.token_counts import count_tokens, count_bpe_tokens
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def rows(vocabulary):
    """Return edge-case rows plus random texts built from vocabulary pieces of all scripts."""
    rng = random.Random(0)
    pieces = [vocabulary.surfaces[piece].decode() for piece in vocabulary.text_ids] + [
        " ",
        "\r",
        "\n",
    ] * 2000
    return make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(pieces, k=60)), None, None) for n in range(500)
    ]


def test_token_counts_match_sentencepiece(spark, rows, vocabulary, processor):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens", "count"),
        vocabulary,
        limit=1,
    )
    sizes = [
        (row[0], len((row[1] or "").encode()), len(processor.encode(row[1] or "")))
        for row in rows
    ]
    expected = [(*size, size[2] > 1, "mine") for size in sizes]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit", "count"),
        expected,
    )


@settings(max_examples=300, deadline=None)
@given(
    st.text("ab", max_size=30),
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 5)),
)
def test_heap_based_bpe_matches_naive_merging(text, merges):
    symbols = list(text)
    while pairs := [
        (merges[a + b], pos)
        for pos, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in merges
    ]:
        pos = min(pairs)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    assert count_bpe_tokens(text, merges) == len(symbols)


def test_sampled_pieces_decode_to_original_text(spark, rows, vocabulary, processor):
    encoded_df = sample_pieces(
        with_conflicting_columns(documents(spark, rows), "piece_ids", "lossless", "0"),
        vocabulary,
        alpha=0.1,
    )
    decoded_rows = decode_pieces(encoded_df, vocabulary, into="decoded").collect()
    assert_same_rows(
        [(row.doc_id, row.decoded) for row in decoded_rows], [row[:2] for row in rows]
    )
    for row in decoded_rows:
        assert row.lossless and row.n_pieces == len(row.piece_ids or [])
        assert processor.decode(row.piece_ids or []) == (row.text or "")
        byte_fallbacks = [
            piece for piece in row.piece_ids or [] if processor.is_byte(piece)
        ]
        assert "▁" in (row.text or "") or byte_fallbacks == list(
            filter(processor.is_byte, processor.encode(row.text or ""))
        )


@pytest.mark.parametrize("alpha", [0.0, 0.15])
def test_segmentation_frequencies_match_exact_probabilities(spark, vocabulary, alpha):
    ranks = {
        vocabulary.surfaces[piece]: (int(piece), rank)
        for rank, piece in enumerate(vocabulary.text_ids, 1)
    }
    harmonic_sum = sum(1 / rank for _, rank in ranks.values())

    def compute_segmentation_weights(suffix):
        if not suffix:
            return {(): 1.0}
        prefix_matches = [
            (size, *ranks[suffix[:size]])
            for size in range(1, len(suffix) + 1)
            if suffix[:size] in ranks
        ]
        return {
            (piece, *tail): (rank * harmonic_sum) ** -alpha * weight
            for size, piece, rank in prefix_matches
            for tail, weight in compute_segmentation_weights(suffix[size:]).items()
        }

    num_samples = 30_000
    expected_weights = compute_segmentation_weights(" théme a".encode())
    encoded_df = sample_pieces(
        spark.range(num_samples).toDF("doc_id").withColumn("text", lit("théme a")),
        vocabulary,
        alpha,
    )
    observed_counts = Counter(
        {
            tuple(ids): count
            for ids, count in encoded_df.groupBy("piece_ids").count().collect()
        }
    )
    assert (
        observed_counts.keys() <= expected_weights.keys() and len(observed_counts) > 10
    )
    for ids, weight in expected_weights.items():
        expected_count = num_samples * weight / sum(expected_weights.values())
        assert (
            abs(observed_counts[ids] - expected_count)
            < 5 * math.sqrt(expected_count) + 2
        )


def test_sampling_is_deterministic_per_key_and_seed(spark, vocabulary):
    docs_df = documents(spark, [prose(0)] * 3 + [prose(seed) for seed in range(30)])
    baseline = dict(
        sample_pieces(docs_df, vocabulary).select("doc_id", "piece_ids").collect()
    )
    subset_df = (
        docs_df.filter("doc_id % 2 = 0")
        .repartition(5)
        .sortWithinPartitions(desc("doc_id"))
    )
    assert all(
        baseline[row.doc_id] == row.piece_ids
        for row in sample_pieces(subset_df, vocabulary).collect()
    )
    assert (
        baseline[0]
        != baseline[1]
        != sample_pieces(docs_df.filter("doc_id = 1"), vocabulary, seed=1)
        .first()
        .piece_ids
    )


def test_sampling_uses_model_probabilities_when_available(spark, vocabulary, processor):
    scores = np.full(len(vocabulary.scores), -20.5)
    high_score_ids = [processor.piece_to_id(piece) for piece in ("▁", "th", "e")]
    scores[high_score_ids] = -0.5
    encoded_df = sample_pieces(
        documents(spark, ["the"]), vocabulary._replace(scores=scores), alpha=5
    )
    assert encoded_df.first().piece_ids == high_score_ids


def test_decoding_handles_special_and_invalid_ids(spark, vocabulary, processor):
    word_id = processor.piece_to_id("▁the")
    invalid_byte_id = processor.piece_to_id("<0xFF>")
    ids_df = spark.createDataFrame(
        [([1, word_id, None, -4, 10**6, invalid_byte_id, 2],)], "piece_ids array<int>"
    )
    assert decode_pieces(ids_df, vocabulary).first().text == "the�"


def test_empty_input(spark, vocabulary):
    empty_df = documents(spark, [])
    assert count_tokens(empty_df, vocabulary).collect() == []
    assert (
        decode_pieces(sample_pieces(empty_df, vocabulary), vocabulary).collect() == []
    )


def test_queries_on_stored_documents(spark, small_data, processor):
    texts = dict(
        spark.read.parquet(f"{small_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    counts_df = queries.token_counts(spark, small_data).select("doc_id", "n_tokens")
    assert_same_rows(
        counts_df,
        [(doc_id, len(processor.encode(text))) for doc_id, text in texts.items()],
    )
    encoded_rows = queries.sampled_pieces(spark, small_data).collect()
    assert {
        row.doc_id: processor.decode(row.piece_ids) for row in encoded_rows
    } == texts
