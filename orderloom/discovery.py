"""Discover the library's query functions by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def find_queries(*subpackages: str) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in ``subpackages`` whose signatures start with ``spark, source``."""
    queries = {}
    for subpackage in subpackages:
        package = import_module(f"orderloom.{subpackage}")
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                has_query_signature = list(inspect.signature(func).parameters)[:2] == [
                    "spark",
                    "source",
                ]
                if (
                    has_query_signature
                    and func.__module__ == module.name
                    and not name.startswith("_")
                ):
                    queries[name] = func
    return dict(sorted(queries.items()))
