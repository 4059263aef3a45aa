"""Metrics from the fallback feed's action lists.

Each list is ``array<struct<action_type, value>>``: ordered, a type may repeat
and values are text. The helpers use Spark's higher-order array functions
(``filter``, ``aggregate``), so a record is handled in one JVM expression with
no Python in the loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.parsing import parse_count, parse_decimal, parse_double

ACTION_TYPE = "struct<action_type:string,value:string>"


def as_list(col: Column) -> Column:
    """A NULL list reads as an empty one."""
    return F.coalesce(col, F.array().cast(f"array<{ACTION_TYPE}>"))


def _is_type(entry: Column, types: Sequence[str]) -> Column:
    return entry["action_type"].isin(*types)


def first_count(actions: Column, action_type: str) -> Column:
    """Value of the FIRST entry of ``action_type`` if it is an integer, else 0.

    Later entries of the same type are not tried.
    """
    first = F.get(F.filter(as_list(actions), lambda e: e["action_type"] == action_type), 0)
    return F.coalesce(parse_count(first["value"]), F.lit(0).cast("bigint"))


def first_nonzero_count(actions: Column, action_types: Sequence[str]) -> Column:
    """First non-zero :func:`first_count` among ``action_types`` in priority order, else 0."""
    counts = [first_count(actions, t) for t in action_types]
    return F.coalesce(*[F.nullif(c, F.lit(0)) for c in counts[:-1]], counts[-1])


def conversion_value(values: Column, costs: Column, count: Column, types: Sequence[str],
                     cost_fallback: bool = True) -> Column:
    """Conversion value with the cost-based fallback, as ``decimal(18,4)``.

    The first value entry (list order) of an accepted type that is a number > 0
    wins. Otherwise, when ``count`` > 0, ``count`` x the first parsable cost
    entry of an accepted type, rounded half-up to cents (skipped when
    ``cost_fallback`` is off). Otherwise, or when that product is out of range, 0.
    """
    positive = F.filter(
        as_list(values),
        lambda e: _is_type(e, types) & F.coalesce(parse_double(e["value"]) > 0, F.lit(False)),
    )
    direct = parse_decimal(F.get(positive, 0)["value"], 18, 4)
    priced = F.filter(
        as_list(costs),
        lambda e: _is_type(e, types) & parse_decimal(e["value"], 18, 8).isNotNull(),
    )
    unit_cost = parse_decimal(F.get(priced, 0)["value"], 18, 8)
    # Both factors are kept small enough for an exact product; a value no column can hold counts as none.
    from_cost = F.round(count.try_cast("decimal(18,0)") * unit_cost, 2).try_cast("decimal(18,4)")
    zero = F.lit(0).cast("decimal(18,4)")
    if not cost_fallback:
        return F.coalesce(direct, zero)
    return (
        F.when(direct.isNotNull(), direct)
        .when((count > 0) & unit_cost.isNotNull(), F.coalesce(from_cost, zero))
        .otherwise(zero)
    )


def summed_count(actions: Column, action_type: str) -> Column:
    """Sum of ALL entries of ``action_type``; a non-integer value counts 0, and so does a sum out of range."""
    total = F.aggregate(
        F.filter(as_list(actions), lambda e: e["action_type"] == action_type),
        F.lit(0).cast("bigint"),
        lambda acc, e: F.try_add(acc, F.coalesce(parse_count(e["value"]), F.lit(0).cast("bigint"))),
    )
    return F.coalesce(total, F.lit(0).cast("bigint"))


def summed_value(actions: Column) -> Column:
    """Sum of the numeric values of ALL entries of any type, in list order; bad values count 0."""
    return F.aggregate(
        as_list(actions),
        F.lit(0.0).cast("double"),
        lambda acc, e: acc + F.coalesce(parse_double(e["value"]), F.lit(0.0)),
    )
