"""Column expressions and row keys shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.types import AtomicType, VariantType

from riskloom.functions.values import column

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["doc_key", "row_key"]


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(F.col("text").cast("string"), lit(""))).alias(
        "text"
    )


def row_key(docs: DataFrame) -> list[Column]:
    """Return the two `ROW_KEY` hash columns, which identify rows even when `doc_id` is null or duplicated.

    The hashes are content-based, so they are stable across task retries. Rows that match on all atomic,
    non-variant columns share a key and are treated as interchangeable.
    """
    atomic_columns = [
        column(field.name)
        for field in docs.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    null_flags = [col.isNull() for col in atomic_columns]
    return [
        xxhash64("doc_id", "text").alias("doc_key"),
        xxhash64(*null_flags, *atomic_columns).alias("row_key"),
    ]


def wrap_documents(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest each row in a `document` struct so that input columns cannot collide with an operator's own columns."""
    return docs.select(struct("*").alias("document"), *extra_columns)


def unwrap_documents(
    wrapped_docs: DataFrame, updates: Mapping[str, Column]
) -> DataFrame:
    """Undo `wrap_documents`. Each entry in `updates` replaces the column of the same name, or is appended."""
    document = F.col("document")
    for name, value in updates.items():
        document = document.withField(name, value)
    return wrapped_docs.select(document.alias("document")).select("document.*")


def deduplicate_by_row_key(docs: DataFrame) -> DataFrame:
    """Return one wrapped `document` per `ROW_KEY`. Duplicates are pruned map-side, and a join can reuse the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    return (
        wrap_documents(docs, *row_key(docs))
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .drop("copy")
    )


def expand_struct(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column, replacing any column of the same name."""
    field_names = docs.select(struct_col).schema[0].dataType.names
    return docs.withColumns({name: struct_col[name] for name in field_names})
