"""Registry for looking up analyses by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwise.plans import (
    affinity,
    estimates,
    ingestion,
    itemsets,
    maintenance,
    preparation,
    quality,
    recommendations,
    rules,
    streams,
    validation,
)

Analysis = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    preparation,
    quality,
    ingestion,
    itemsets,
    rules,
    affinity,
    recommendations,
    validation,
    estimates,
    maintenance,
    streams,
)


def analyses() -> dict[str, Analysis]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
