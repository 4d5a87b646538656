"""Registry of built-in jobs by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbflow.plans import (
    capacity,
    couriers,
    dashboard,
    files,
    messages,
    models,
    orders,
    quality,
    reports,
    retention,
    stream_events,
    stream_windows,
    windows,
)

_AREAS = (
    messages,
    files,
    stream_windows,
    stream_events,
    windows,
    reports,
    dashboard,
    quality,
    orders,
    couriers,
    capacity,
    retention,
    models,
)


@dataclass(frozen=True)
class Plan:
    area: str
    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


PLANS = {
    name: Plan(
        module.__name__.rpartition(".")[2],
        member,
        vars(module).get(f"{name.upper()}_SQL"),
    )
    for module in _AREAS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
