"""Every ready-made query by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tally.plans import audit, logs, purchases, requests, text

AREAS = {
    "purchases": purchases,
    "audit": audit,
    "requests": requests,
    "logs": logs,
    "text": text,
}


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public ``(spark, data_dir)`` functions of the plan modules, by name.

    Those that keep a stored result also take the ``output`` folder whose contents it replaces.
    """
    found = {}
    for module in AREAS.values():
        for name, func in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(func).parameters)
            if not name.startswith("_") and func.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and params[2:] in ([], ["output"]):
                found[name] = func
    return found
