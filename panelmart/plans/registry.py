"""Registry of all named queries, used to list them and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelmart.plans import (
    comparisons,
    deliveries,
    learning,
    profiles,
    quality,
    revisions,
    serving,
    streams,
    trends,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (
        zones,
        serving,
        deliveries,
        quality,
        profiles,
        comparisons,
        trends,
        revisions,
        streams,
        learning,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and not name.startswith("_")
}
