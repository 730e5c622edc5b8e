"""Registry of queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logweir.queries import (
    clients,
    content,
    estimates,
    jobs,
    quality,
    reports,
    steps,
    storage,
    streams,
    traffic,
    upkeep,
    visits,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    reports,
    traffic,
    content,
    clients,
    visits,
    quality,
    estimates,
    jobs,
    upkeep,
    streams,
    storage,
    steps,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
