"""Scan texts for license notices with ordered signature rules, using only built-in Spark functions.

A single pass over a text's words finds its keywords, and only patterns whose required keywords are all present are
evaluated. Most texts have no candidate patterns. In the rest, each word is prefixed with its index so that a match
includes its own position.

Overlapping detections are then resolved. A detection is suppressed if it overlaps one of higher priority, or is
contained in one of the same priority. For identical spans, the earlier rule wins. For example, "GNU Lesser General
Public License" is not also detected as the GPL.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    forall,
    inline,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from riskloom.llm.documents import ROW_KEY, row_key
from riskloom.llm.license_signatures import SIGNATURES, Signature
from riskloom.llm.repeats import salt_duplicates
from riskloom.operators.reshape import literal_struct_array

# Phrases that are always reported, regardless of rule matches or suppression.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = "rule int, label string, gate array<array<string>>, pattern string, priority int, confidence double"


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Detect license notices in the full text of each document, tokenized on ASCII whitespace and punctuation.

    Output columns:

    - `doc_id` and `n_words`.
    - `n_base` and `base_labels`: the number of matches of `phrases`, and their labels.
    - `first_word` and `last_word`: the zero-based word indices where the first and last phrase matches start, or
      null if there are none.
    - `labels`: the distinct phrase and detection labels, sorted and comma-separated.
    - `score`: the maximum detection confidence, or 0 if there are no detections.
    - `detections`: the unsuppressed detections in text order, each with `first_word`, `last_word` and `label`.

    Null text is treated as empty. Each input row produces one output row, even for duplicate rows and duplicate or
    null IDs. Other columns are ignored. Runtime is linear in text length, and text is only shuffled for heavily
    duplicated IDs.
    """
    matches = _find_matches(
        salt_duplicates(docs.select("doc_id", "text")), signatures, phrases
    )
    resolved = matches.withColumn(
        "stands", ~_is_suppressed({signature.priority for signature in signatures})
    )
    # Each copy of an input row contributes all of its matches plus one sentinel row with a null rule.
    n_copies = count_if(col("rule").isNull())
    is_base = col("rule").isNotNull() & col("priority").isNull()
    is_kept = col("stands")
    summary = resolved.groupBy(*ROW_KEY, "doc_id", "n_words").agg(
        n_copies.alias("copies"),
        call_function("div", count_if(is_base), n_copies).alias("n_base"),
        F.min(when(is_base, col("first_word"))).alias("first_word"),
        F.max(when(is_base, col("first_word"))).alias("last_word"),
        _concat_labels(is_base).alias("base_labels"),
        _concat_labels(is_base | is_kept).alias("labels"),
        coalesce(F.max(when(is_kept, col("confidence"))), lit(0.0)).alias("score"),
        sort_array(
            collect_list(when(is_kept, struct("first_word", "last_word", "label")))
        ).alias("detections"),
    )
    return summary.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies", *ROW_KEY
    )


def _find_matches(
    docs: DataFrame, signatures: Sequence[Signature], phrases: Mapping[str, str]
) -> DataFrame:
    """Return one row per rule or phrase match, plus a sentinel row per document. Phrases have a null priority."""
    all_signatures = [
        *signatures,
        *(
            Signature(label, phrase, phrase, None, None)
            for phrase, label in phrases.items()
        ),
    ]
    prefilters = [
        [group.split("|") for group in signature.keywords.split()]
        for signature in all_signatures
    ]
    rules = [
        {
            **signature._asdict(),
            "rule": rule_id,
            "gate": groups,
            "pattern": _to_indexed_pattern(signature.pattern),
        }
        for rule_id, (signature, groups) in enumerate(zip(all_signatures, prefilters))
    ]
    keywords = split(
        lit(
            " ".join(
                sorted(
                    {
                        word
                        for groups in prefilters
                        for group in groups
                        for word in group
                    }
                )
            )
        ),
        " ",
    )

    def filter_rules(found_keywords: Column) -> Column:
        def has_keywords(rule: Column) -> Column:
            return forall(
                rule["gate"], lambda group: arrays_overlap(group, found_keywords)
            )

        return when(
            size(found_keywords) > 0,
            F.filter(literal_struct_array(rules, _RULE_SCHEMA), has_keywords),
        )

    def extract_matches(indexed_text: Column) -> Column:
        def match_rule(rule: Column) -> Column:
            return transform(
                regexp_extract_all(indexed_text, rule["pattern"], 0),
                lambda match: _build_match_struct(rule, match),
            )

        return flatten(transform("rules", match_rule))

    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0)
    tokenized = docs.select("doc_id", *row_key(docs), words.alias("words"))
    # Wrapping a value in a single-element array makes Spark evaluate it once instead of once per rule.
    with_rules = tokenized.withColumn(
        "rules", transform(array(array_intersect("words", keywords)), filter_rules)[0]
    )
    indexed_text = array_join(
        transform("words", lambda word, i: concat(lit(" "), i, lit(":"), word)), ""
    )
    matches = when(
        size("rules") > 0, transform(array(indexed_text), extract_matches)[0]
    ).otherwise(array())
    with_word_count = with_rules.withColumn("n_words", size("words").cast("bigint"))
    return with_word_count.select(
        "doc_id", *ROW_KEY, "n_words", inline(concat(matches, array(lit(None))))
    )


def _to_indexed_pattern(pattern: str) -> str:
    """Convert a pattern that matches "some words" into one that matches the indexed form " 0:some 1:words"."""
    return f" (?:{pattern})".replace(" ", "(?: [0-9]++:)") + "(?![^ ])"


def _build_match_struct(rule: Column, match: Column) -> Column:
    first = (
        substring_index(substring_index(match, ":", 1), " ", -1)
        .cast("bigint")
        .alias("first_word")
    )
    last = (
        substring_index(substring_index(match, " ", -1), ":", 1)
        .cast("bigint")
        .alias("last_word")
    )
    return struct(
        *[
            rule[name].alias(name)
            for name in ("rule", "label", "priority", "confidence")
        ],
        first,
        last,
    )


def _is_suppressed(priorities: set[int]) -> Column:
    """Return whether a detection is suppressed by an overlapping one, or null for rows without a priority.

    Needs only two window passes per document, regardless of the number of detections.
    """
    priority = col("priority")
    first = col("first_word")
    last = col("last_word")
    doc_window = Window.partitionBy(*ROW_KEY)
    preceding = doc_window.orderBy(first, last.desc(), "rule").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following = doc_window.orderBy(first.desc(), last, desc("rule")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    suppressed = lit(None).cast("boolean")
    for level in sorted(priorities):
        is_overridden = (
            (F.max(when(priority == level, last)).over(preceding) >= last)
            | (F.max(when(priority > level, last)).over(preceding) >= first)
            | (F.min(when(priority > level, first)).over(following) <= last)
        )
        suppressed = when(
            priority == level, coalesce(is_overridden, lit(False))
        ).otherwise(suppressed)
    return suppressed


def _concat_labels(condition: Column) -> Column:
    return array_join(sort_array(collect_set(when(condition, col("label")))), ",")
