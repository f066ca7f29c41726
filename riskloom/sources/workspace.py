"""Materialize intermediate results on shared storage so that they survive executor loss.

The directory is configured by `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
)

from riskloom.functions.values import quoted
from riskloom.sources.files import escape_glob, resolve_hadoop_path, copy_hidden_files

MAX_BROADCAST_BYTES_SETTING = "spark.riskloom.maxBroadcastBytes"

_FOLDER_SETTING = "spark.checkpoint.dir"
_MAX_BROADCAST_BYTES = 64 * 2**20
# An in-memory row takes one word per column plus one for its null bitmap.
_WORD_BYTES = 8
# Approximate worst-case words per row added by a broadcast join's hash table, which grows by doubling.
_HASH_TABLE_WORDS = 12


class _SizeStats(NamedTuple):
    rows: int
    content_bytes: int


# Size statistics for the DataFrames returned by `pin` and `stage`, collected while they were written.
_size_cache: WeakKeyDictionary[DataFrame, _SizeStats] = WeakKeyDictionary()
# The paths that `stage` created for each active `staging_scope`, outermost scope first.
_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scopes", default=())


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark checkpoints to a subdirectory of the directory configured at startup, which may have changed since.
        file_system, hadoop_path = resolve_hadoop_path(spark, configured_dir)
        if (
            current_dir is None
            or current_dir.rpartition("/")[0]
            != file_system.makeQualified(hadoop_path).toString()
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_readable_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return `pattern` plus the paths of readable copies of any hidden files ('_' or '.' prefix) that it matches."""
    return [
        pattern,
        *map(
            escape_glob,
            copy_hidden_files(
                spark, pattern, lambda: make_scratch_path(spark, "revealed")
            ),
        ),
    ]


def pin(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint. Best for narrow tables that are read back in full."""
    if df in _size_cache:
        return df
    get_shared_folder(df.sparkSession)
    # New expression IDs keep the optimizer from confusing the checkpoint with its source in a join.
    observed_df, observation = _observe_size(df.toDF(*df.columns))
    checkpointed_df = observed_df.checkpoint()
    _size_cache[checkpointed_df] = _SizeStats(**observation.get)
    return checkpointed_df


def stage(df: DataFrame, outlive_scope: bool = False) -> DataFrame:
    """Materialize `df` as a Parquet table.

    Best for wide tables, where readers benefit from column pruning, and for loops, where Spark should
    plan each iteration from actual sizes rather than compounding estimates. The table is deleted when
    the innermost `staging_scope` exits or, with `outlive_scope`, when its parent scope exits.
    """
    if df in _size_cache and not outlive_scope:
        return df
    spark = df.sparkSession
    path = make_scratch_path(spark, "stage")
    observed_df, observation = _observe_size(df)
    observed_df.write.parquet(path)
    if enclosing_scopes := _scopes.get()[: -1 if outlive_scope else None]:
        enclosing_scopes[-1].append(path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    _size_cache[staged_df] = _SizeStats(**observation.get)
    return staged_df


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that `stage` created in the block on normal exit, so that streams do not accumulate them."""
    staged_paths: list[str] = []
    token = _scopes.set((*_scopes.get(), staged_paths))
    try:
        yield
    finally:
        _scopes.reset(token)
    for path in staged_paths:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def row_count(df: DataFrame) -> int:
    """Return the row count, without running a job if `df` came from `pin` or `stage`."""
    return _size_cache[df].rows if df in _size_cache else df.count()


def rename_columns(df: DataFrame, *names: str) -> DataFrame:
    """Rename all columns, preserving the size statistics collected by `pin` or `stage`."""
    result = df.toDF(*names)
    if df in _size_cache:
        _size_cache[result] = _size_cache[df]
    return result


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` came from `pin` or `stage`, has only atomic or numeric array columns, and fits the limit."""
    dtypes = [field.dataType for field in df.schema]
    if df not in _size_cache or not all(
        isinstance(dtype, AtomicType) or _is_numeric_array(dtype) for dtype in dtypes
    ):
        return False
    size = (
        _size_cache[df].rows * _WORD_BYTES * (len(dtypes) + 1 + _HASH_TABLE_WORDS)
        + _size_cache[df].content_bytes
    )
    return size <= int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_SETTING, str(_MAX_BROADCAST_BYTES))
    )


def _is_numeric_array(dtype: DataType) -> bool:
    return isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType)


def _observe_size(df: DataFrame) -> tuple[DataFrame, Observation]:
    size_exprs = ["0L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif _is_numeric_array(field.dataType):
            size_exprs.append(
                f"{_WORD_BYTES}L * coalesce(array_size({quoted(field.name)}) + 2, 0)"
            )
    observation = Observation()
    content_bytes = expr(f"coalesce(sum({' + '.join(size_exprs)}), 0) AS content_bytes")
    return df.observe(observation, expr("count(*) AS rows"), content_bytes), observation
