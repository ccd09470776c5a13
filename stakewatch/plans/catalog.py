"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stakewatch.plans import (
    alerts,
    models,
    quality,
    reads,
    reports,
    service,
    streams,
    totals,
    withdrawals,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        totals,
        withdrawals,
        alerts,
        reads,
        reports,
        quality,
        models,
        service,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
