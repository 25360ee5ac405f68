"""Small column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_empty(col: str | Column) -> Column:
    """True when a string column is neither null nor empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))


def endpoint(host: str = "response_host", port: str = "response_port") -> Column:
    """The reply address ``host:port`` of a request."""
    return F.concat(F.col(host), F.lit(":"), F.col(port).cast("string"))


def floor_to(col: str | Column, step_ms: int) -> Column:
    """Epoch-aligned start of the ``step_ms`` bucket holding a millisecond time."""
    c = F.col(col) if isinstance(col, str) else col
    return (c - F.pmod(c, F.lit(step_ms).cast("bigint"))).cast("bigint")


def round_half_away(col: str | Column) -> Column:
    """Round a double to the nearest integer, halves away from zero, as a bigint."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 0).cast("bigint")


def last_position_values(writes: str | Column) -> Column:
    """One entry per distinct key of a write list, holding the value at the key's
    last position, sorted by key; a key written twice keeps its later value."""
    w = F.col(writes) if isinstance(writes, str) else writes
    indexed = F.transform(w, lambda e, i: F.struct(e["key"].alias("key"), i.alias("pos"), e["value"].alias("value")))
    keys = F.array_sort(F.array_distinct(F.transform(w, lambda e: e["key"])))
    return F.transform(
        keys,
        lambda k: F.struct(
            k.alias("key"),
            F.array_max(
                F.transform(
                    F.filter(indexed, lambda e: e["key"] == k),
                    lambda e: F.struct(e["pos"].alias("pos"), e["value"].alias("value")),
                )
            )["value"].alias("value"),
        ),
    )
