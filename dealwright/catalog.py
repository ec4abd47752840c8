"""All batch jobs and reports by name. Each is a function of a session and a folder of tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dealwright.metrics import queries as metrics
from dealwright.models import queries as models
from dealwright.plans import queries as plans
from dealwright.quality import queries as quality
from dealwright.reports import queries as reports
from dealwright.text import queries as text

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, quality, metrics, reports, text, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
