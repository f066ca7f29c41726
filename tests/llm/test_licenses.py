"""Tests for license detection against hand-written cases and a brute-force scan of every pattern on every text."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskloom.llm import queries, queries_sql
from riskloom.llm.license_signatures import SIGNATURES, Signature
from riskloom.llm.licenses import scan_licenses
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up import (
    DOCUMENT_COLUMNS,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.made_up import write_parquet

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")

# These notices are synthetic test data.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License. All rights reserved.": ["mit", "reserved"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General\nPublic Licence": ["agpl"],
    "the GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0"],
    "// SPDX-License-Identifier: Made-Up-1.0": ["other-license"],
    "https://creativecommons.org/licenses/by-nd/4.0/ or GPLv3": ["cc-by-nd", "gpl-3.0"],
    "Copyright (c) 2021 Nobody. Tous droits réservés.": ["copyright", "reserved"],
    "Er kam mit dem Apache, the general public came by, a soccer by-law, transmit license plates": [],
}


def brute_force_license_matches(text):
    normalized = " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))
    hits = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
            signature,
        )
        for rule_index, signature in enumerate(SIGNATURES)
        for match in re.finditer(
            f"(?<![^ ])(?:{signature.pattern})(?![^ ])", normalized
        )
    ]

    def suppresses(hit, other):
        if hit[3].priority != other[3].priority:
            return (
                hit[3].priority > other[3].priority
                and hit[0] <= other[1]
                and other[0] <= hit[1]
            )
        return (
            hit[0] <= other[0]
            and other[1] <= hit[1]
            and (hit[:2] != other[:2] or hit[2] < other[2])
        )

    return sorted(
        (*hit[:2], hit[3].label)
        for hit in hits
        if not any(suppresses(other, hit) for other in hits)
    )


def expand_signature(signature):
    examples = set()

    @settings(
        max_examples=8,
        derandomize=True,
        database=None,
        suppress_health_check=list(HealthCheck),
        deadline=None,
    )
    @given(st.from_regex(signature.pattern, fullmatch=True))
    def collect_example(text):
        examples.add(text)

    collect_example()
    return sorted(examples)


def detections(spark, texts, **options):
    rows = scan_licenses(documents(spark, texts), **options).orderBy("doc_id").collect()
    return [[tuple(detection) for detection in row.detections] for row in rows]


def test_detects_most_specific_license(spark):
    assert [
        [label for *_, label in matches] for matches in detections(spark, NOTICES)
    ] == list(NOTICES.values())


def test_keyword_prefilter_and_overlap_resolution_match_brute_force(spark):
    texts = [
        example for signature in SIGNATURES for example in expand_signature(signature)
    ]
    rng = random.Random(0)
    texts += [", ".join(rng.choices(texts, k=12)).title() for _ in range(100)]
    assert len(SIGNATURES) > 200
    for text, matches in zip(texts, detections(spark, texts), strict=True):
        assert matches and matches == brute_force_license_matches(text), text


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(spark):
    rules = [
        ("low", "a b", 0),
        ("high", "b c", 1),
        ("late", "c d", 0),
        ("outer", "e f g", 0),
        ("inner", "f", 0),
    ]
    rules += [("twin", "e f g", 0), ("beside", "g h", 0)]
    signatures = [
        Signature(label, pattern, pattern, priority, 0.5)
        for label, pattern, priority in rules
    ]
    matches = detections(spark, ["a b c d e f g h"], signatures=signatures)
    assert matches == [[(1, 2, "high"), (4, 6, "outer"), (6, 7, "beside")]]


def test_keeps_base_labels_of_suppressed_detections(spark):
    docs = with_conflicting_columns(
        documents(spark, ["x CC-BY-NC; cc by", None]),
        "words",
        "label",
        "rules",
        "score",
    )
    expected = [
        (0, 6, 2, 1, 4, "cc-by", "cc-by,cc-by-nc", 0.8),
        (1, 0, 0, None, None, "", "", 0.0),
    ]
    assert_same_rows(scan_licenses(docs).drop("detections"), expected)


def test_phrases_match_sql_on_edge_cases_and_duplicate_rows(spark, tmp_path):
    texts = [
        *NOTICES,
        "cc by " * 20_000,
        "écc by cc byé cc_by ALL\x00RIGHTS\x7fRESERVED",
        "general publİc license",
    ]
    rows = make_edge_case_rows() + [
        (doc_id, text, None, None) for text in texts for doc_id in (7, 7, None)
    ]
    write_parquet(tmp_path / "documents.parquet", rows, DOCUMENT_COLUMNS)
    result_df = queries.license_scan(spark, str(tmp_path))
    assert_matches_sql(
        result_df.select(*BASE_COLUMNS), queries_sql.LICENSE_PHRASES, str(tmp_path)
    )


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_matches_sql_and_uses_no_python_udfs(spark, medium_data):
    result_df = queries.license_scan(spark, medium_data)
    assert_matches_sql(
        result_df.select(*BASE_COLUMNS), queries_sql.LICENSE_PHRASES, medium_data
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == plan.count("Exchange") == 1 and not re.search(
        "EvalPython|InArrow", plan
    )
