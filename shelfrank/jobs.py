"""Job registry. A job is a public function of a job module whose first parameters are `spark` and `data_dir`."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans import (
    assembly,
    cleaning,
    diagnostics,
    embeddings,
    experiments,
    loading,
    maintenance,
    modelling,
    pair_features,
    retrieval,
    serving,
    term_weights,
    tuning,
)
from shelfrank.streaming import backfill

_JOB_MODULES = (
    experiments,
    loading,
    assembly,
    cleaning,
    pair_features,
    term_weights,
    embeddings,
    retrieval,
    modelling,
    tuning,
    diagnostics,
    serving,
    maintenance,
    backfill,
)


def discover_jobs(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_JOB_MODULES)
