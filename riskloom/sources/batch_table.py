"""Parquet tables updated in numbered batches, with atomic commits that are safe across interruptions and reruns.

Each batch is written to its own directory and becomes visible only once its empty marker file exists in `commits`.
Data is not modified in place: readers see the table before or after a batch, never a partial write, and the cost
of a batch is proportional to the rows it changes. A table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from riskloom.operators.joins import sparse_lookup_join
from riskloom.operators.reshape import create_empty_df, stack
from riskloom.sources.files import list_names, touch

_CHANGES, _SNAPSHOTS = "changes", "snapshots"
_BATCH, _REMOVED = "batch_no", "is_removed"
# Compact after this many batches to limit the number of directories and row versions that a reader must merge.
_BATCHES_PER_SNAPSHOT = 32


class BatchTable:
    """A merge-on-read table at `path`. With a `key`, batches upsert and delete rows; otherwise they only append.

    Pass `schema` if the table may be read before its first batch is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted({*self._complete(_CHANGES), *self._complete(_SNAPSHOTS)})

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def write(
        self,
        batch_id: int,
        rows: DataFrame,
        removed: DataFrame | None = None,
        redo: bool = False,
    ) -> None:
        """Write and commit a batch. An already committed batch is skipped, or overwritten if `redo` is set.

        `removed` contains the keys to delete from the table. Each key may appear at most once per batch.
        """
        self._schema = rows.schema
        committed_ids = self.batches()
        if batch_id in committed_ids and not redo:
            return
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {committed_ids[-1]} in {self.path}"
            )
        if (
            batch_id not in committed_ids
            and len(self._current_folders(None)[1]) >= _BATCHES_PER_SNAPSHOT
        ):
            self.compact()
        if removed is not None:
            rows = stack(rows, removed.select(*self.key, lit(True).alias(_REMOVED)))
        self._store(rows, _CHANGES, batch_id)

    def replace(self, rows: DataFrame, at_least: int = 0) -> int:
        """Overwrite the table with `rows` as a new snapshot and return its batch ID, which is `at_least` or higher."""
        self._schema = rows.schema
        batch_id = max(self.next_batch(), at_least)
        self._store(rows, _SNAPSHOTS, batch_id)
        return batch_id

    def compact(self) -> None:
        """Rewrite the table as a single snapshot, so that readers do not have to merge earlier batches.

        Superseded directories are not deleted; cleanup is left to the storage retention policy.
        """
        _, change_ids = self._current_folders(None)
        if change_ids:
            df = self.read()
            # Cluster by date so that scans can still skip files with old data.
            self._store(
                df.orderBy("event_date") if "event_date" in df.columns else df,
                _SNAPSHOTS,
                change_ids[-1],
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current table, or its state before the given batch ID."""
        return self._merged(before, lambda df: df)

    def read_matching(self, lookup_df: DataFrame, spread_by: str) -> DataFrame:
        """Return the rows that match the staged `lookup_df`, using a semi join applied during the scan.

        The join runs before versions are merged, so all versions and tombstones of a key must have the same values
        in the join columns. Rows with a skewed join key are distributed across tasks by the `spread_by` column.
        """
        return self._merged(
            None,
            lambda df: sparse_lookup_join(
                df, lookup_df, lookup_df.columns, "semi", spread_by
            ),
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a single batch."""
        return (
            self._load(_CHANGES, [batch_id])
            .filter(f"{_REMOVED} IS NULL")
            .drop(_BATCH, _REMOVED)
        )

    def _merged(
        self, before: int | None, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        snapshot_ids, change_ids = self._current_folders(before)
        dfs = (
            [filter_rows(self._load(_SNAPSHOTS, snapshot_ids))] if snapshot_ids else []
        )
        if change_ids or not snapshot_ids:
            changes_df = filter_rows(self._load(_CHANGES, change_ids))
            if self.key:
                dfs = [df.join(changes_df, self.key, "anti") for df in dfs]
                changes_df = (
                    self._latest(changes_df) if len(change_ids) > 1 else changes_df
                )
                changes_df = changes_df.filter(f"{_REMOVED} IS NULL")
            dfs.append(changes_df)
        return stack(*dfs).select(*self._columns().names)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.key).orderBy(desc(_BATCH))
        return (
            changes_df.withColumn("_version", row_number().over(version_window))
            .filter("_version = 1")
            .drop("_version")
        )

    def _current_folders(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the ID of the latest snapshot, if any, and the IDs of the change batches after it."""
        snapshot_ids, change_ids = (
            [
                batch_id
                for batch_id in self._complete(batch_type)
                if before is None or batch_id < before
            ]
            for batch_type in (_SNAPSHOTS, _CHANGES)
        )
        return snapshot_ids[-1:], [
            batch_id
            for batch_id in change_ids
            if not snapshot_ids or batch_id > snapshot_ids[-1]
        ]

    def _complete(self, batch_type: str) -> list[int]:
        return sorted(
            map(int, list_names(self.spark, f"{self.path}/commits/{batch_type}"))
        )

    def _folder(self, batch_type: str, batch_id: int) -> str:
        return f"{self.path}/{batch_type}/{_BATCH}={batch_id}"

    def _store(self, rows: DataFrame, batch_type: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self._folder(batch_type, batch_id))
        touch(self.spark, f"{self.path}/commits/{batch_type}/{batch_id}")

    def _load(self, batch_type: str, batch_ids: Sequence[int]) -> DataFrame:
        schema = StructType(
            [
                *self._columns(),
                StructField(_REMOVED, BooleanType()),
                StructField(_BATCH, LongType()),
            ]
        )
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{batch_type}"
        )
        return reader.parquet(
            *[self._folder(batch_type, batch_id) for batch_id in batch_ids]
        )

    def _columns(self) -> StructType:
        if self._schema is None:
            snapshot_ids, change_ids = self._current_folders(None)
            if not snapshot_ids and not change_ids:
                raise FileNotFoundError(f"No table at {self.path}")
            latest_path = (
                self._folder(_CHANGES, change_ids[-1])
                if change_ids
                else self._folder(_SNAPSHOTS, snapshot_ids[-1])
            )
            self._schema = self.spark.read.parquet(latest_path).drop(_REMOVED).schema
        return self._schema
