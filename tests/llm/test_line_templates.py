"""Tests for line templates against hand-written cases and a pure-Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

from riskloom.llm import queries
from riskloom.llm.line_templates import (
    TemplateConfig,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)

# The names and addresses are fictional.
FOOTERS = [
    "Posted by Ann on 3 May in News",
    "Posted by Bo on 12 May in Sport",
    "Posted  by Cy on 1st May in Arts\r",
]


def mask_line(line):
    tokens = [
        "<*>" if re.search("[0-9@]|://", token) else token
        for token in split_words(line)
    ]
    return tuple(tokens if set(tokens) - {"<*>"} else split_words(line))


def fields(tokens):
    return min(3, len(tokens) * 30 // 100)


def get_blocking_keys(tokens):
    suffix = tokens[2:]
    num_segments = fields(tokens) + 1
    bounds = [len(suffix) * i // num_segments for i in range(num_segments + 1)]
    return [
        (len(tokens), tokens[:2], i, suffix[bounds[i] : bounds[i + 1]])
        for i in range(num_segments)
    ]


def brute_force_clean_texts(texts):
    lines = [
        (text, mask_line(line))
        for text in texts
        for line in (text or "").split("\n")
        if split_words(line)
    ]
    block_sizes = Counter(
        key for _, tokens in lines for key in get_blocking_keys(tokens)
    )
    candidates = {
        (text, tokens)
        for text, tokens in lines
        if any(block_sizes[key] >= 3 for key in get_blocking_keys(tokens))
    }
    supports = Counter(
        (len(tokens), tokens[:2], *indexed_token)
        for _, tokens in candidates
        for indexed_token in enumerate(tokens)
    )
    templates = {}
    texts_by_template = defaultdict(set)
    for text, tokens in candidates:
        counts = [
            supports[len(tokens), tokens[:2], *indexed_token]
            for indexed_token in enumerate(tokens)
        ]
        min_support = sorted(counts)[fields(tokens)]
        templates[tokens] = tuple(
            "<*>" if count < min_support else token
            for token, count in zip(tokens, counts)
        )
        texts_by_template[templates[tokens]].add(text)

    def clean_text(text):
        original_lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in original_lines
            if len(texts_by_template[templates.get(mask_line(line))]) < 3
        ]
        return (
            text and "\n".join(retained_lines),
            len(original_lines),
            len(original_lines) - len(retained_lines),
        )

    return [clean_text(text) for text in texts]


def test_masks_variable_fields_and_preserves_body_text(spark):
    non_template_line = "Posted by hand the letter reached us late"
    texts = [
        f"{prose(i)}\n\n{footer}\nPage {i} of 9" for i, footer in enumerate(FOOTERS)
    ] + [non_template_line]
    docs = documents(spark, texts)
    assert_same_rows(
        find_recurring_templates(docs),
        [("Posted by <*> on <*> May in <*>", 3), ("Page <*> of <*>", 3)],
    )
    expected = [(prose(i) + "\n", 7, 2) for i in range(3)] + [(non_template_line, 1, 0)]
    assert_same_rows(
        drop_recurring_lines(docs).select("text", "n_lines", "n_dropped_lines"),
        expected,
    )


def test_ignores_duplicate_texts_numeric_lines_and_repeats_within_a_document(spark):
    texts = ["same text"] * 4 + ["again\n" * 5, "1 2\nin two", "3 4\nin two", "5 6"]
    assert_same_rows(
        drop_recurring_lines(documents(spark, texts)).select("doc_id", "text"),
        enumerate(texts),
    )


def test_keep_first_preserves_template_in_first_text_and_its_duplicates(spark):
    rows = [(None, "menu\na"), (5, "menu"), (2, "b\nmenu"), (9, "b\nmenu")]
    docs = documents(spark, [(*row, None, None) for row in rows])
    cleaned_df = drop_recurring_lines(
        docs, TemplateConfig(min_documents=2, leading_tokens=1), keep_first=True
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [(None, "a"), (5, ""), *rows[2:]]
    )


def test_matches_brute_force_on_edge_cases_and_overlapping_templates(
    spark, whole_or_sliced
):
    rng = random.Random(0)

    def make_line():
        return " ".join(
            rng.choice(("a", "a", "a", "a", "b", "c", "7", "x@y"))
            for _ in range(rng.choice((1, 5, 11)))
        )

    rows = make_edge_case_rows() + [
        (100 + i, f"{make_line()}\n{make_line()}", None, None) for i in range(150)
    ]
    rows.append((500, "\n".join(["a"] * 20_000), None, None))
    docs = with_conflicting_columns(
        documents(spark, rows), "line", "numbers", "text_hash", "spread", "n_lines"
    )
    cleaned_df = drop_recurring_lines(docs)
    assert cleaned_df.columns == [*docs.columns, "n_dropped_lines"]
    expected = [
        (row[0], *result, "mine")
        for row, result in zip(rows, brute_force_clean_texts([row[1] for row in rows]))
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped_lines", "numbers"),
        expected,
    )


def test_handles_empty_input(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_stored_documents(spark, medium_data):
    ids, texts = zip(
        *spark.read.parquet(f"{medium_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, *result) for doc_id, result in zip(ids, brute_force_clean_texts(texts))
    ]
    assert_same_rows(queries.line_dedup(spark, medium_data), expected)
    assert 0 < sum(row[3] for row in expected) < 0.2 * sum(row[2] for row in expected)
