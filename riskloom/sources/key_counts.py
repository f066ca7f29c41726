"""Incremental per-key row counts for append-only tables. Cost scales with the number of keys rather than rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskloom.operators.reshape import stack
from riskloom.sources.batch_table import BatchTable


def count_rows_per_key(table: BatchTable, key: str, before: int) -> DataFrame:
    """Return the row count (`rows`) per non-null `key` of an append-only table, over batches earlier than `before`.

    The counts are persisted under the table's path. Each batch is counted once, the first time it is needed.
    """

    def count_by_key(df: DataFrame) -> DataFrame:
        return df.dropna(subset=[key]).groupBy(key).agg(count("*").alias("rows"))

    counts = BatchTable(
        table.spark,
        f"{table.path}/rows_per_{key}",
        [key],
        count_by_key(table.read(before=0)).schema,
    )
    first_uncounted_batch = counts.next_batch()
    for batch_id in table.batches():
        if first_uncounted_batch <= batch_id < before:
            batch_counts = count_by_key(table.read_batch(batch_id))
            prior_counts = counts.read().join(batch_counts, key, "semi")
            counts.write(
                batch_id,
                stack(batch_counts, prior_counts)
                .groupBy(key)
                .agg(F.sum("rows").alias("rows")),
            )
    return counts.read(before)
