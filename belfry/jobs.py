"""Job registry: every public function in a `queries` module that takes `(spark, data_dir)`."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from belfry.learning import queries as learning
from belfry.loading import queries as loading
from belfry.matching import queries as matching
from belfry.models import queries as models
from belfry.plans import queries as plans
from belfry.publishing import queries as publishing
from belfry.quality import queries as quality
from belfry.reports import queries as reports
from belfry.staging import queries as staging
from belfry.streaming import queries as streaming

_MODULES = (
    plans,
    staging,
    models,
    reports,
    publishing,
    quality,
    matching,
    loading,
    streaming,
    learning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
