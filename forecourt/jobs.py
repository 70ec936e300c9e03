"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from forecourt.plans import (
    cards,
    comparison,
    crawl,
    features,
    feeds,
    history,
    loads,
    market,
    merge,
    pricing,
    sketches,
    validation,
)
from forecourt.streaming import crawl as crawl_streams
from forecourt.streaming import listings as listing_streams
from forecourt.streaming import prices as price_streams

_MODULES = (
    *(
        crawl,
        cards,
        feeds,
        merge,
        loads,
        history,
        market,
        sketches,
        features,
        pricing,
        validation,
        comparison,
    ),
    *(crawl_streams, listing_streams, price_streams),
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the jobs defined in each module: public functions that take ``spark`` first and return a DataFrame."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(member.__annotations__)[:1] == ["spark"]
        and member.__annotations__.get("return") == "DataFrame"
    }


JOBS = discover_jobs(*_MODULES)
