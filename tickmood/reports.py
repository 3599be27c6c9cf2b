"""Discovery of the report queries that run against a dataset directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickmood import models, plans, streaming

Report = Callable[..., DataFrame]


def discover_reports() -> dict[str, Report]:
    """Return all public functions with the signature ``query(spark, data_dir, ...) -> DataFrame``, keyed by name."""
    reports = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            reports.update(
                {
                    name: func
                    for name, func in functions
                    if func.__module__ == module_info.name and _is_report(func)
                }
            )
    return dict(sorted(reports.items()))


def _is_report(func: Callable) -> bool:
    signature = inspect.signature(func)
    takes_dataset = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        takes_dataset
        and signature.return_annotation == "DataFrame"
        and not func.__name__.startswith("_")
    )
