"""Registry of the ``(spark, data_dir)`` jobs and queries that the CLI can run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from hitcurve.evaluation import queries as evaluation
from hitcurve.explore import queries as exploration
from hitcurve.features import queries as features
from hitcurve.learning import queries as learning
from hitcurve.plans import (
    experiments,
    explore,
    ingest,
    prepare,
    study,
    train,
    tune,
    update,
)
from hitcurve.streaming import queries as streaming
from hitcurve.timeseries import queries as timeseries

_JOB_MODULES = (
    ingest,
    prepare,
    update,
    explore,
    train,
    experiments,
    tune,
    study,
    streaming,
)
_QUERY_MODULES = (features, exploration, timeseries, learning, evaluation)


def build_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return every job and query that runs on a data folder, keyed by name."""
    return discover_runnables(*_JOB_MODULES, *_QUERY_MODULES)


def discover_runnables(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public ``(spark, data_dir) -> DataFrame`` functions defined in ``modules``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_runnable(function)
    }


def _is_runnable(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
