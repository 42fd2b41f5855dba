"""Registry of the built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.queries import (
    analysis,
    checks,
    cleaning,
    duplicates,
    enforcement,
    imports,
    maintenance,
    preparation,
    profiles,
    retention,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    preparation,
    maintenance,
    enforcement,
    retention,
    imports,
    cleaning,
    checks,
    duplicates,
    storage,
    profiles,
    analysis,
    streams,
)


def all_queries() -> dict[str, Query]:
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
