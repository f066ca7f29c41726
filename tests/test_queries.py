"""Compare each catalog query with its reference SQL, if any, on typical, edge-case and empty tables."""

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future
from contextlib import nullcontext
from functools import partial

import pytest

from riskloom.queries.catalog import Query, all_queries
from tests.comparison import assert_matches_sql, run_ahead
from tests.made_up import make_edge_case_tables, tiny_slices, write_data_folder


def get_reference_sql(query: Query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["ordinary", "odd", "empty"])
def comparisons(
    request, spark, small_data, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    data_dir = small_data
    if request.param != "ordinary":
        tables = make_edge_case_tables(240 if request.param == "odd" else 0)
        data_dir = write_data_folder(
            spark, tmp_path_factory.mktemp(request.param), tables
        )

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(QUERIES[name]), data_dir
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["comparisons"] == request.param
    ]
    with tiny_slices(spark) if request.param == "odd" else nullcontext():
        with run_ahead(
            {name: partial(compare_with_sql, name) for name in selected_names}
        ) as futures:
            yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
