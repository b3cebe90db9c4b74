"""Registry of named queries: the public functions taking ``(spark, data_dir)`` in each package's query modules."""

from __future__ import annotations

import inspect
from collections.abc import Mapping
from typing import Any, get_type_hints

from curbline.definitions import Query
from curbline.models import queries as models
from curbline.network import queries as network
from curbline.plans import queries as plans
from curbline.plans import steps
from curbline.quality import queries as quality
from curbline.reports import queries as reports
from curbline.spatial import queries as spatial
from curbline.streaming import queries as streaming

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, steps, quality, reports, spatial, network, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_description(query: Query) -> str:
    return inspect.getdoc(query).partition("\n")[0]


def get_default_params(query: Query) -> dict[str, Any]:
    """Return the query's optional parameters and their default values."""
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def convert_arguments(query: Query, raw_args: Mapping[str, str]) -> dict[str, Any]:
    """Validate argument names and parse the values of integer-typed parameters."""
    defaults = get_default_params(query)
    if unknown := sorted(raw_args.keys() - defaults.keys()):
        raise ValueError(
            f"{query.__name__} has no parameter {unknown[0]!r}; it takes {sorted(defaults)}"
        )
    types = get_type_hints(query)
    return {
        name: int(value) if types[name] in (int, int | None) else value
        for name, value in raw_args.items()
    }
