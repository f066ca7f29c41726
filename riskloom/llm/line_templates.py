"""Remove lines whose template recurs across documents, using a fixed-depth parse tree (He et al., ICWS 2017).

Tokens containing a digit, @ or :// are masked up front. The tree then routes each line to a leaf by its token
count and leading tokens. Within a leaf, the least frequent tokens at their position are treated as the line's
variable fields, so "Posted by Ann on 3 May" and "Posted by Bo on 12 May" share a template. Templates depend on
token frequencies rather than input order, so the result is deterministic under any partitioning.

Most lines are unique prose, so a blocking step filters them out before template extraction. A line with at most
v fields is split into v + 1 segments, one of which it must share with all lines of its template. The hash of the
leaf and segment is the blocking key (`twig`), and only lines with a frequent key are compared token by token.
The implementation uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.documents import WORD_PATTERN, unwrap_documents, wrap_documents
from riskloom.operators.joins import lookup_join, sparse_lookup_join
from riskloom.sources.workspace import stage, staging_scope

WILDCARD = "<*>"

_VARIABLE_TOKEN_PATTERN = r"(?<!\S)(?=\S*?(?:[0-9@]|://))\S+"
_TEXT_KEY = ["text_hash", "text_bytes"]


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for detecting recurring line templates.

    The parse tree routes on the first `leading_tokens` tokens. Besides masked tokens, a line has at most
    `max_fields` variable fields, making up at most `max_field_percent` of its tokens. A template is recurring if
    it appears in at least `min_documents` distinct texts. Exact duplicates of a text count once, since removing
    them is left to document deduplication.
    """

    min_documents: int = 3
    leading_tokens: int = 2
    max_fields: int = 3
    max_field_percent: int = 30

    def __post_init__(self) -> None:
        if self.min_documents < 2 or min(self.leading_tokens, self.max_fields) < 0:
            raise ValueError(
                "min_documents must be at least 2, and leading_tokens and max_fields not negative"
            )
        if not 0 <= self.max_field_percent < 100:
            raise ValueError("max_field_percent must be from 0 to 99")

    def leaf(self) -> Column:
        """Return the hash identifying the parse tree leaf for the `tokens` column."""
        return xxhash64(size("tokens"), F.slice("tokens", 1, self.leading_tokens))

    def fields(self) -> Column:
        """Return the maximum number of variable fields allowed for the `tokens` column."""
        return expr(
            f"int(least({self.max_fields}, size(tokens) * {self.max_field_percent}L DIV 100))"
        )


def find_recurring_templates(
    docs: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return each recurring `template`, with `<*>` for variable fields, and its distinct text count `n_documents`."""
    lines, templates = _parse_lines(docs, config)
    recurring = _filter_recurring(lines, config).join(
        templates.drop("wording").distinct(), "template_hash"
    )
    return recurring.select("template", "n_documents")


def drop_recurring_lines(
    docs: DataFrame, config: TemplateConfig = TemplateConfig(), keep_first: bool = False
) -> DataFrame:
    """Remove lines with a recurring template from `text`, and add `n_lines` (original count) and `n_dropped_lines`.

    Lines are split on line feeds and tokens on ASCII whitespace. With `keep_first`, each template is kept in the
    text with the lowest `doc_id` containing it, and in that text's duplicates, so it remains in the corpus.

    Blank lines and lines that repeat only within one text are always kept. A line consisting only of variable
    tokens, such as a row of numbers, is compared without masking. A null text stays null and has 0 lines. A text
    with all lines removed becomes empty. All rows and other columns are preserved regardless of `doc_id`;
    existing columns with the output names are overwritten. Identical texts produce identical output.
    """
    with staging_scope(docs.sparkSession):
        lines, _ = _parse_lines(docs, config)
        recurring = stage(
            _filter_recurring(lines, config).select("template_hash", "first_text")
        )
        lines_to_drop = lookup_join(
            lines, recurring, ["template_hash"], "inner", spread_by="text_hash"
        )
        lines_to_drop = (
            lines_to_drop.filter("text_hash != first_text")
            if keep_first
            else lines_to_drop
        )
        lines_to_drop = stage(_collect_line_numbers(lines_to_drop), outlive_scope=True)

    joined = sparse_lookup_join(
        wrap_documents(docs, *_salted_text_keys()),
        lines_to_drop,
        _TEXT_KEY,
        spread_by="spread",
    )
    text = col("document.text")
    drop_indices = col("numbers")
    # Wrap the lines in a single-element array so Spark splits the text once rather than once per line.
    retained_lines = transform(
        array(split(text, "\n")), lambda lines: _remove_at_indices(lines, drop_indices)
    )
    n_lines = octet_length(text) - octet_length(replace(text, lit("\n"))) + 1
    return unwrap_documents(
        joined,
        {
            "text": when(drop_indices.isNull(), text).otherwise(
                array_join(retained_lines[0], "\n")
            ),
            "n_lines": coalesce(n_lines, lit(0)).cast("bigint"),
            "n_dropped_lines": coalesce(array_size(drop_indices), lit(0)).cast(
                "bigint"
            ),
        },
    )


def _parse_lines(
    docs: DataFrame, config: TemplateConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate lines (text key, `doc_id`, line `number`, `template_hash`) and their extracted templates."""
    texts = docs.filter("text IS NOT NULL").select(
        "doc_id", "text", *_salted_text_keys()
    )
    exploded = texts.select(
        *_TEXT_KEY,
        "doc_id",
        "spread",
        posexplode(split("text", "\n")).alias("number", "line"),
    )
    blocking_keys = stage(_hash_line_segments(exploded, config))
    frequent_keys = stage(
        blocking_keys.groupBy("twig")
        .count()
        .filter(col("count") >= config.min_documents)
        .select("twig")
    )
    line_id = xxhash64(*_TEXT_KEY, "number").alias("place")
    candidate_ids = stage(
        sparse_lookup_join(
            blocking_keys, frequent_keys, ["twig"], "semi", spread_by="text_hash"
        )
        .select(line_id)
        .distinct()
    )

    candidates = sparse_lookup_join(
        exploded.select("*", line_id),
        candidate_ids,
        ["place"],
        "semi",
        spread_by="spread",
    )
    lines = stage(
        candidates.select(
            *_TEXT_KEY,
            "doc_id",
            "number",
            array_join(_masked_tokens(), " ").alias("wording"),
        )
    )
    line_counts = stage(
        lines.groupBy("wording").agg(count_distinct("text_hash").alias("n_texts"))
    )
    templates = _extract_templates(line_counts, config).withColumn(
        "template_hash", xxhash64("template")
    )
    hashed_lines = lines.withColumn("wording", xxhash64("wording"))
    parsed = lookup_join(
        hashed_lines,
        stage(templates.drop("template")),
        ["wording"],
        "inner",
        spread_by="text_hash",
    )
    return stage(parsed.drop("wording")), templates


def _hash_line_segments(lines: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return one blocking key (`twig`) per segment of each non-blank line: a hash of the leaf and the segment."""
    tokenized = lines.filter(col("line").rlike(WORD_PATTERN)).select(
        *_TEXT_KEY, "number", _masked_tokens().alias("tokens")
    )
    segments = tokenized.withColumn(
        "stretch", explode(sequence(lit(0), config.fields()))
    )
    n_trailing = greatest(size("tokens") - config.leading_tokens, lit(0)).cast("bigint")
    start, stop = (
        (n_trailing * (col("stretch") + offset) / (config.fields() + 1)).cast("int")
        for offset in (0, 1)
    )
    blocking_key = xxhash64(
        config.leaf(),
        "stretch",
        F.slice("tokens", config.leading_tokens + start + 1, stop - start),
    )
    return segments.select(*_TEXT_KEY, "number", blocking_key.alias("twig"))


def _extract_templates(line_counts: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return the `template` for each distinct masked line (`wording`), keyed by that line's hash.

    A token's support is the number of texts containing it at that position in that leaf, summed over distinct
    masked lines. With up to v fields allowed, tokens with lower support than the (v + 1)-th rarest are variable.
    """
    tokenized = line_counts.select(
        xxhash64("wording").alias("wording"),
        "n_texts",
        split("wording", " ").alias("tokens"),
    )
    with_leaf = tokenized.withColumn("leaf", config.leaf())
    tokens = with_leaf.select(
        "wording", "n_texts", "leaf", posexplode("tokens").alias("position", "token")
    )
    token_keys = stage(
        tokens.selectExpr(
            "wording", "n_texts", "position", "xxhash64(leaf, position, token) AS cell"
        )
    )
    supports = stage(token_keys.groupBy("cell").agg(F.sum("n_texts").alias("support")))
    ordered_supports = sort_array(collect_list(struct("position", "support")))[
        "support"
    ].alias("supports")
    line_supports = (
        lookup_join(token_keys, supports, ["cell"], "inner", spread_by="wording")
        .groupBy("wording")
        .agg(ordered_supports)
    )

    def mask_rare_tokens(min_support: Column) -> Column:
        return zip_with(
            "tokens",
            "supports",
            lambda token, n: when(n < min_support, WILDCARD).otherwise(token),
        )

    template = transform(
        F.slice(sort_array("supports"), config.fields() + 1, 1), mask_rare_tokens
    )[0]
    return tokenized.join(line_supports, "wording").select(
        "wording", array_join(template, " ").alias("template")
    )


def _filter_recurring(lines: DataFrame, config: TemplateConfig) -> DataFrame:
    first_text = F.min(struct(col("doc_id").isNull(), "doc_id", "text_hash"))[
        "text_hash"
    ].alias("first_text")
    counts = lines.groupBy("template_hash").agg(
        count_distinct("text_hash").alias("n_documents"), first_text
    )
    return counts.filter(col("n_documents") >= config.min_documents)


def _masked_tokens() -> Column:
    """Tokenize the `line` column, masking variable tokens unless the line has no other tokens."""
    line = col("line")
    masked = regexp_replace(line, _VARIABLE_TOKEN_PATTERN, WILDCARD)
    should_mask = (line.rlike("[0-9@]") | line.contains("://")) & replace(
        masked, lit(WILDCARD)
    ).rlike(WORD_PATTERN)
    return regexp_extract_all(
        when(should_mask, masked).otherwise(line), lit(WORD_PATTERN), 0
    )


def _salted_text_keys() -> list[Column]:
    """Return the join key columns for a text, plus a salt (`spread`) that distributes duplicates across tasks."""
    return [
        xxhash64("text").alias("text_hash"),
        coalesce(octet_length("text"), lit(-1)).alias("text_bytes"),
        xxhash64("doc_id").alias("spread"),
    ]


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_TEXT_KEY).agg(collect_set("number").alias("numbers"))


def _remove_at_indices(values: Column, indices: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), size(values) - 1), indices)
    return transform(remaining_indices, lambda index: get(values, index))
