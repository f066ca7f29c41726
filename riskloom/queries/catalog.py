"""Registry for looking up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.queries import (
    corrections,
    entities,
    estimates,
    evaluation,
    features,
    intake,
    learning,
    profiling,
    scoring,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function with signature `(spark, data_dir)` defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            intake,
            features,
            scoring,
            corrections,
            evaluation,
            profiling,
            entities,
            estimates,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
