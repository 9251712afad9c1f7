"""Registry of predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlake.plans import (
    dashboard,
    feeds,
    fleet,
    geography,
    lakes,
    learning,
    live,
    pricing,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (feeds, lakes, dashboard, pricing, geography, fleet, live, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
