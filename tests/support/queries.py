"""Helpers for discovering the library's batch queries and running them concurrently."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import SparkSession

from shoptide import plans
from shoptide.plans.statements import has_sql
from tests.support.compare import assert_matches_reference

# Small queries spend most of their time on planning and file commits, so several can run at once.
MAX_CONCURRENT_QUERIES = 6


def get_library_functions() -> dict[str, Callable]:
    """Return the functions defined in the job modules, keyed by name."""
    functions = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        )
        functions |= {
            name: func for name, func in members if func.__module__ == module_info.name
        }
    return dict(sorted(functions.items()))


# All functions that have a reference SQL statement with the same name.
QUERIES_WITH_REFERENCE_SQL = {
    name: func for name, func in get_library_functions().items() if has_sql(name)
}


def get_selected_query_names(request) -> list[str]:
    """Return the distinct query names of the selected tests that use the calling fixture."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return list(dict.fromkeys(item.callspec.params["name"] for item in tests))


def validate_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Validate each query against its reference SQL. A future's ``result()`` re-raises any failure."""

    def validate_query(name: str) -> None:
        assert_matches_reference(
            QUERIES_WITH_REFERENCE_SQL[name](spark, data_dir), name, data_dir
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {name: pool.submit(validate_query, name) for name in names}
