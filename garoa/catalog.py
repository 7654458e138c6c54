"""Registry of all queries by name, used by the CLI and by checks that run on every query."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from garoa.climate import queries as climate
from garoa.models import queries as models
from garoa.plans import queries as plans
from garoa.quality import queries as quality
from garoa.spatial import queries as spatial
from garoa.steps import queries as steps
from garoa.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, streaming, quality, climate, spatial, models, steps)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
