"""Job registry: public functions in the job modules whose first parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loadloom.plans import (
    baselines,
    exploration,
    forecast_log,
    importance,
    ingest,
    maintenance,
    model_store,
    preparation,
    readings,
    scoring,
    study,
    temperature,
    training,
)
from loadloom.streaming import deliveries, forecasts, load

_BATCH_MODULES = (
    ingest,
    readings,
    maintenance,
    exploration,
    temperature,
    preparation,
    baselines,
    training,
    scoring,
)
_MODULES = (
    *_BATCH_MODULES,
    model_store,
    importance,
    forecast_log,
    study,
    deliveries,
    load,
    forecasts,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}
