"""File system utilities for operations that Spark's readers and writers do not expose.

They use the Hadoop FileSystem API, so they work for every path that Spark can read.
"""

import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

# Spark's readers skip files whose names start with '_' or '.'. Copies of those files get this prefix.
HIDDEN_COPY_PREFIX = "riskloom-revealed-"

_MAX_OPEN_FILES = 16
_COLON_ERROR_MESSAGE = (
    "Hadoop cannot open a file whose name has a colon; rename that file in {}"
)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob."""
    return len(_glob_statuses(spark, pattern)) > 0


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        map(base_name, _statuses_to_paths(spark, file_system.listStatus(hadoop_path)))
    )


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def copy_hidden_files(
    spark: SparkSession, pattern: str, get_target_dir: Callable[[], str]
) -> list[str]:
    """Copy matching hidden files to `get_target_dir()`, skipping existing copies, and return the target paths."""
    matches = (
        _statuses_to_paths(spark, statuses)
        if (statuses := _glob_statuses(spark, pattern))
        else []
    )
    if any(":" in base_name(path) for path in matches):
        raise ValueError(_COLON_ERROR_MESSAGE.format(pattern))
    hidden_paths = [path for path in matches if base_name(path).startswith(("_", "."))]
    target_paths = [
        f"{get_target_dir()}/{HIDDEN_COPY_PREFIX}{base_name(path)}"
        for path in hidden_paths
    ]
    for path, target_path in zip(hidden_paths, target_paths):
        if not is_file(spark, target_path):
            file_system, temp_path = resolve_hadoop_path(spark, f"{target_path}.part")
            copy_args = (
                *resolve_hadoop_path(spark, path),
                file_system,
                temp_path,
                False,
                file_system.getConf(),
            )
            _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").copy(*copy_args)
            if not file_system.rename(
                temp_path, resolve_hadoop_path(spark, target_path)[1]
            ):
                raise OSError(f"Could not copy {path} to {target_path}")
    return target_paths


def map_files[T](df: DataFrame, func: Callable[[SparkSession, str], T]) -> dict[str, T]:
    """Apply `func` concurrently to each input file of `df`. The result keys match Spark's `_metadata.file_path`."""
    uris = [re.sub("^([^/]*)///", r"\1/", uri) for uri in df.inputFiles()]
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return dict(
            zip(uris, pool.map(lambda uri: func(df.sparkSession, unquote(uri)), uris))
        )


def read_first_line_and_size(spark: SparkSession, path: str) -> tuple[str | None, int]:
    """Return a text file's first non-empty line and its size in bytes, without reading the rest of the file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream_reader = _get_java_class(spark, "java.io.InputStreamReader")(
        file_system.open(hadoop_path), "UTF-8"
    )
    with closing(
        _get_java_class(spark, "java.io.BufferedReader")(stream_reader)
    ) as reader:
        line = (reader.readLine() or "").removeprefix("\ufeff")
        while line == "":
            line = reader.readLine()
    return line, file_system.getFileStatus(hadoop_path).getLen()


def parquet_columns(spark: SparkSession, path: str) -> set[str]:
    """Return the names of a Parquet file's top-level primitive columns, read from its footer."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    input_file_cls = _get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader_cls = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(
        reader_cls.open(input_file_cls.fromPath(hadoop_path, file_system.getConf()))
    ) as reader:
        return set(
            re.findall(
                r"^  \w+ \S+ (\w+)(?:;| [(=])",
                reader.getFileMetaData().getSchema().toString(),
                re.M,
            )
        )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a regular file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def find_data_files(
    spark: SparkSession, path: str, formats: Sequence[str]
) -> dict[str, str]:
    """Map each of the `formats` found at `path` to a path or glob that Spark can read it from.

    `path` is a directory, in which other files are ignored, or a file or glob with one of `formats` as its extension.
    """
    path = path.rstrip("/")
    expected_extensions = " or ".join(f".{fmt}" for fmt in formats)
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    suffix = path.rpartition(".")[2]
    if suffix in formats:
        return {suffix: path}
    if is_file(spark, path):
        raise ValueError(
            f"Unsupported file format, expected {expected_extensions}: {path}"
        )
    paths_by_format = {
        fmt: f"{path}/*.{fmt}" for fmt in formats if exists(spark, f"{path}/*.{fmt}")
    }
    if (
        not paths_by_format
        and "parquet" in formats
        and _is_partitioned_parquet(spark, path)
    ):
        paths_by_format = {"parquet": path}
    if not paths_by_format:
        raise FileNotFoundError(f"No {expected_extensions} files in {path}")
    return paths_by_format


def _is_partitioned_parquet(spark: SparkSession, path: str) -> bool:
    partitions = _glob_statuses(spark, f"{path}/*=*")
    if not partitions:
        return exists(spark, f"{path}/*.parquet")
    return _is_partitioned_parquet(spark, partitions[0].getPath().toString())


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    try:
        return file_system.globStatus(hadoop_path) or ()
    except IllegalArgumentException as error:
        if "URISyntaxException" not in str(error):
            raise
        raise ValueError(_COLON_ERROR_MESSAGE.format(pattern)) from error


def _statuses_to_paths(
    spark: SparkSession, statuses: Sequence[JavaObject]
) -> list[str]:
    # Concatenate the paths in the JVM to avoid one Py4J call per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [path for path in joined_paths.split("\0") if path]


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark.sparkContext._jvm, name)
