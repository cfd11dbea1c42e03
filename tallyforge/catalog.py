"""Finding the queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.comments import queries as comments
from tallyforge.plans.integers import queries as integers
from tallyforge.plans.lists import queries as lists
from tallyforge.plans.load import queries as load
from tallyforge.plans.motion import queries as motion
from tallyforge.plans.readings import queries as readings
from tallyforge.plans.tables import queries as tables
from tallyforge.streaming import queries as streams


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the `queries` modules. Each takes a session and a table folder."""
    return {
        name: member
        for module in (
            lists,
            integers,
            tables,
            readings,
            load,
            comments,
            motion,
            streams,
        )
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
