"""Tests for source mixing: hand-computed targets, and consistency between a mix's blocks, documents and usage."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if

from riskloom.llm import queries
from riskloom.llm.mixing import mix_sources, permute_indices, compute_source_targets
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)


def make_numbered_rows():
    """Build rows in which each word encodes its document id and position."""
    sources = ("big", "big", "big", "small", "unused", None)
    return [
        (
            doc_id,
            " ".join(f"{doc_id}.{pos}" for pos in range(doc_id % 23)),
            None,
            sources[doc_id % 6],
        )
        for doc_id in range(300)
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 200, "c": 790, "d": 0}
    weights = {"a": 3, "b": 1, "c": 2, "d": 5}
    assert compute_source_targets(sizes, weights, 1.5, 2) == {
        "a": 20,
        "b": 400,
        "c": 1080,
        "d": 0,
    }
    assert compute_source_targets(sizes, weights, 0.32, 2) == {
        "a": 20,
        "b": 100,
        "c": 200,
        "d": 0,
    }
    assert compute_source_targets(sizes, {"b": 1, "e": 1}, 1, 2) == {
        "a": 0,
        "b": 400,
        "c": 0,
        "d": 0,
    }


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4096])
def test_different_keys_produce_different_permutations(size):
    first, second = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key)
        ).tolist()
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or sorted(first) != first != second


def test_blocks_documents_and_usage_are_consistent(spark):
    docs = with_conflicting_columns(
        documents(spark, make_numbered_rows()),
        "size",
        "start",
        "spans",
        "taken",
        "words",
    )
    mix = mix_sources(
        docs,
        {"big": 2, "small": 5, None: 1},
        share=0.9,
        max_epochs=2,
        block_words=8,
        shard_blocks=5,
    )
    blocks = mix.blocks().collect()
    usage = mix.usage().collect()
    mixed_df = mix.documents()

    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in mixed_df.collect() for word in split_words(row.text)
    )
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(
        int(word.split(".")[0]) for word in word_counts.elements()
    ) == Counter({r.doc_id: r.taken for r in usage})
    for source, size, target in {
        (row.source, row.source_size, row.target) for row in usage
    }:
        source_blocks = [block.words for block in blocks if block.source == source]
        assert sum(map(len, source_blocks)) == pytest.approx(target, abs=0.5)
        assert sum(len(block) != 8 for block in source_blocks) <= 2
        assert all(
            target // size <= word_counts[word] <= -(-target // size)
            for block in source_blocks
            for word in block
        )
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(slot, 5) for slot in range(len(blocks))
    ]


def test_source_counts_per_shard_have_multinomial_variance(spark):
    docs = documents(
        spark, [(doc_id, "w " * 1000, None, "ab"[doc_id % 2]) for doc_id in range(40)]
    )
    spans = mix_sources(docs, {"a": 1, "b": 3}, block_words=2, shard_blocks=100).spans
    counts = [
        row[1]
        for row in spans.groupBy("shard").agg(count_if(col("source") == "a")).collect()
    ]
    assert (len(counts), np.mean(counts)) == (200, 25)
    assert np.var(counts) == pytest.approx(100 * 0.25 * 0.75, rel=0.35)


def test_mix_is_independent_of_partitioning_on_edge_cases(spark):
    rows = make_edge_case_rows(3000)
    usage = queries.build_standard_mix(documents(spark, rows)).usage().collect()
    assert_same_rows(
        [(r.doc_id, r.size, r.source) for r in usage],
        [(r[0], len(split_words(r[1])), r[3]) for r in rows],
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    repartitioned_mix = queries.build_standard_mix(
        documents(other_session, rows[::-1]).repartition(5)
    )
    assert_same_rows(repartitioned_mix.usage(), usage)
    mixed_rows = repartitioned_mix.documents().collect()
    assert sum(len(split_words(row.text)) for row in mixed_rows) == sum(
        row.taken for row in usage
    )
    assert {row.text for row in mixed_rows if row.doc_id == 20} == {rows[20][1]}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_texts_without_words(spark, texts):
    mix = queries.build_standard_mix(documents(spark, texts))
    assert_same_rows(
        mix.usage(), [(doc_id, 0, 0, 0.0, 0, "web") for doc_id in range(len(texts))]
    )
    assert mix.documents().collect() == []


def test_query_assigns_source_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    sources = ("B", "a", "￿", "🙂", None)
    rows = [(doc_id, "w " * 110, None, sources[doc_id % 5]) for doc_id in range(100)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    totals = (
        queries.source_mix(spark, str(tmp_path))
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    targets = zip(sources, (4400, 1925, 3850, 4400, 1925))
    assert_same_rows(
        totals, [(source, 2200, float(target), target) for source, target in targets]
    )
