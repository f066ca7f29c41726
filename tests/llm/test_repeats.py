"""Tests for skewed tables where exact duplicates of one row, including its id, make up at least a third of the rows."""

from collections import Counter

import pytest

from riskloom.llm.language_model import score_with_backoff
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.mixing import mix_sources
from riskloom.llm.repeats import salt_duplicates
from riskloom.llm.simhash import find_near_duplicate_groups
from riskloom.llm.top_k_search import top_k_search
from tests.comparison import assert_same_rows
from tests.llm import test_language_model, test_simhash, test_top_k_search
from tests.llm.made_up import documents, prose, split_words
from tests.made_up import make_df

# This notice is synthetic test data.
NOTICE = "Drawn by us. All rights reserved."
ROWS = [
    *[(7, NOTICE, "xa", "web")] * 50,
    *[(None, None, None, None)] * 17,
    *[(3, prose(3, 9), "xa", "web")] * 2,
    *[(doc_id, prose(doc_id, 9), "xa", "web") for doc_id in range(60)],
]


@pytest.fixture
def docs(spark):
    return documents(spark, ROWS)


def test_salting_numbers_duplicates_and_spreads_them_across_partitions(docs):
    salted_rows = (
        salt_duplicates(docs).selectExpr("*", "spark_partition_id() AS task").collect()
    )
    assert Counter(tuple(row)[:4] for row in salted_rows) == Counter(ROWS)
    assert sorted(row.repeat for row in salted_rows if row.text == NOTICE) == list(
        range(50)
    )
    assert sorted(row.repeat for row in salted_rows if row.doc_id is None) == list(
        range(17)
    )
    assert len({row.task for row in salted_rows if row.text == NOTICE}) > 2


def test_leave_one_out_backoff_scores_count_other_duplicates(docs):
    count_ngrams = test_language_model.ngram_counts
    score = test_language_model.brute_force
    counts = count_ngrams([row[1] for row in ROWS], 3)
    expected = [
        (doc_id, *score(text, counts - count_ngrams([text], 3), 3))
        for doc_id, text, *_ in ROWS
    ]
    assert_same_rows(score_with_backoff(docs, block_bytes=1000), expected)


def test_license_scan_reports_each_duplicate_separately(docs):
    expected = [
        (doc_id, 1, "reserved") if text == NOTICE else (doc_id, 0, "")
        for doc_id, text, *_ in ROWS
    ]
    assert_same_rows(
        scan_licenses(docs).select("doc_id", "n_base", "base_labels"), expected
    )


def test_mix_treats_each_duplicate_as_a_separate_document(docs, sliced):
    mix = mix_sources(docs, {"web": 1}, share=2, max_epochs=2, block_words=8)
    assert_same_rows(mix.documents(), [row for row in ROWS if row[1]] * 2)
    mixed_words = Counter(
        word for block in mix.blocks().collect() for word in block.words
    )
    assert mixed_words == Counter(
        word for row in ROWS * 2 for word in split_words(row[1])
    )


def test_top_k_search_ranks_each_duplicate_vector_separately(spark):
    rows = [(7, [3, -1])] * 40 + [(i, [i % 5, i % 3]) for i in range(10, 70)]
    query_rows = [rows[0], rows[43], rows[47]]
    queries, candidates = (
        make_df(spark, data, test_top_k_search.VECTOR_SCHEMA)
        for data in (query_rows, rows)
    )
    expected = test_top_k_search.brute_force_top_k(query_rows, rows, 50)
    assert_same_rows(top_k_search(queries, candidates, k=50, shard_rows=20), expected)


def test_near_duplicate_grouping_spreads_duplicates_across_partitions(
    spark, docs, sliced
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        groups = (
            find_near_duplicate_groups(docs)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert_same_rows(actual, test_simhash.brute_force_simhash_groups(ROWS))
    assert (
        len(
            {
                row.task
                for row in groups
                if row.fingerprint % 2**64 == test_simhash.simhash(NOTICE)
            }
        )
        > 2
    )
