"""Built-in queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries run the operators and jobs with the settings in `defaults`. Each exact (non-approximate)
query has a `.sql` file of the same name with a DuckDB reference implementation used by the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.queries import (
    behavior,
    catalog,
    estimates,
    history,
    kpis,
    members,
    stages,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in (
            catalog,
            members,
            kpis,
            behavior,
            history,
            streams,
            estimates,
            stages,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
