"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from patronage.plans import (
    cohort_jobs,
    feed_jobs,
    ledger_jobs,
    lifetime_jobs,
    refresh_jobs,
    segment_jobs,
    sketch_jobs,
    value_jobs,
)

_JOB_MODULES = (
    ledger_jobs,
    segment_jobs,
    cohort_jobs,
    lifetime_jobs,
    value_jobs,
    sketch_jobs,
    refresh_jobs,
    feed_jobs,
)

# Register every public function in these modules whose positional parameters are (spark, data_dir).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.getfullargspec(function).args == ["spark", "data_dir"]
}
