"""Salting of exact duplicate rows to avoid partition skew.

Operators partition rows by content, which is deterministic across task retries but sends all duplicates to the
same task. To spread them out, duplicates are counted, which aggregates them map-side before the shuffle, and then
regenerated with a sequence number as the salt.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, explode, least, lit, sequence, sqrt

from riskloom.operators.key_filter import build_bloom_filter
from riskloom.operators.reshape import stack
from riskloom.operators.slicing import get_shuffle_partitions
from riskloom.sources.workspace import row_count, stage


def salt_duplicates(
    df: DataFrame, id_column: str = "doc_id", max_duplicates: int = 16
) -> DataFrame:
    """Add a salt column `repeat` so that at most `max_duplicates` rows are identical. No row is dropped or added.

    Duplicates are numbered from 0 if more than `max_duplicates` rows share their id, including a null id. Nearly all
    other rows get a null salt and are not shuffled. Hot key detection reads only the id column.
    """
    hot_keys = stage(
        df.groupBy(id_column)
        .count()
        .filter(col("count") > max_duplicates)
        .select(id_column)
    )
    if not row_count(hot_keys):
        return df.withColumn("repeat", lit(None).cast("bigint"))
    bloom_filter = build_bloom_filter(hot_keys, [id_column])
    counts = (
        bloom_filter.possible_matches(df)
        .groupBy(*df.columns)
        .agg(count("*").alias("_equal"))
    )
    # Regenerate the n copies of a row in about sqrt(n) batches, distributed across tasks.
    batch_size = ceil(sqrt("_equal"))
    batches = counts.withColumn(
        "_first", explode(sequence(lit(0), col("_equal") - 1, batch_size))
    )
    repartitioned = batches.repartition(
        get_shuffle_partitions(df.sparkSession), *df.columns, "_first"
    )
    salts = sequence("_first", least(col("_first") + batch_size, "_equal") - 1)
    return stack(
        repartitioned.select(*df.columns, explode(salts).alias("repeat")),
        bloom_filter.certain_misses(df),
    )
