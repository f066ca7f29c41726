"""Tests for each stage of the corpus pipeline, using a synthetic corpus with known cases."""

from collections import Counter

import pytest

import corpus_pipeline
from riskloom.sources.workspace import stage
from tests.llm.made_up import DOCUMENT_COLUMNS, EDGE_CASE_TEXTS, prose, split_words
from tests.made_up import write_parquet

COLUMNS = f"{DOCUMENT_COLUMNS}, n_chars bigint, kept string, document string"
CLEAN, JUNK = range(60), range(100, 130)


def write_corpus(data_dir, texts, labels):
    rows = [
        (
            doc_id,
            text,
            None,
            ("a", "b", None)[(doc_id or 0) % 3],
            len(text or ""),
            "mine",
            "mine",
        )
        for doc_id, text in texts
    ]
    write_parquet(data_dir / "documents.parquet", rows, COLUMNS)
    write_parquet(data_dir / "labels.parquet", labels, "doc_id bigint, quality int")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    texts = [
        (doc_id, prose(doc_id) + f"\nPage {doc_id} of the archive" * (doc_id < 10))
        for doc_id in CLEAN
    ]
    # The low-quality documents are synthetic text, deliberately corrupted for this test.
    texts += [(doc_id, prose(doc_id).replace(" ", "$$$ ")) for doc_id in JUNK]
    texts += [
        (200, prose(20)),
        (201, prose(21).replace("\n", " \t")),
        texts[22],
        (None, prose(23)),
    ]
    texts += [(300 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN[::2], *JUNK[::2])]
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), texts, labels)
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows_by_stage = {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(transform(spark, docs, data_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def test_quality_rules_drop_only_low_quality_and_short_texts(results):
    assert Counter(row.doc_id for row in results["quality_rules"]) == Counter(
        [*CLEAN, 200, 201, 22, None]
    )


def test_line_dedup_keeps_footer_only_in_first_document(results):
    texts = {row.doc_id: row.text for row in results["line_dedup"]}
    assert texts[0].endswith("archive") and all(
        texts[doc_id] == prose(doc_id) for doc_id in CLEAN[1:]
    )
    assert all(
        row.n_chars == len(row.text)
        for row in results["line_dedup"] + results["source_mix"]
    )


def test_near_dedup_keeps_one_document_per_group(results):
    assert sorted(row.doc_id for row in results["simhash_near_dedup"]) == list(CLEAN)


def test_source_mix_upsamples_word_count_by_50_percent(results):
    before, after = (
        sum(len(split_words(r.text)) for r in results[name])
        for name in ("simhash_near_dedup", "source_mix")
    )
    assert after == pytest.approx(1.5 * before, abs=2)
    assert max(Counter(row.doc_id for row in results["source_mix"]).values()) == 2


def test_piece_ids_decode_to_source_mix_texts(results, processor):
    decoded = Counter(
        (row.doc_id, processor.decode(row.piece_ids), row.kept)
        for row in results["sentencepiece"]
    )
    assert decoded == Counter(
        (row.doc_id, row.text, "mine") for row in results["source_mix"]
    )


def test_handles_empty_corpus(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert "piece_ids" in encoded_df.columns and encoded_df.collect() == []
