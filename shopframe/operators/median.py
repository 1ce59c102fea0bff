"""Exact medians and other quantiles of many groups, without gathering a group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.sources.sinks import stage

#: Ranges that a pass divides the values around each median into.
RANGES = 4096


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])


def values_at(rows: DataFrame, keys: list[str], value: str, places: dict[str, Column]) -> DataFrame:
    """(keys..., and a column for each of ``places``): the values that stand at these places of each group in rising order.

    A place is counted from 0 and given by the group's number of values, column ``_n``. ``value`` is a bigint; rows without
    one are left out. Null keys form groups of their own. Each pass counts the values of a group by range and goes on inside
    the range that holds the wanted place, so a group that has most rows is counted by many tasks. Values that span 2^43 take
    four passes.
    """
    held = stage(rows.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("bigint").alias("_value")), "ranked_values")
    groups = held.groupBy(*keys).agg(F.count("*").alias("_n"), F.min("_value").alias("_low"), F.max("_value").alias("_high"))
    groups = stage(groups.select("*", *[p.cast("bigint").alias(name) for name, p in places.items()]), "value_groups")
    # _low: start of the range that holds the wanted value; _rank: how many values of this range come before it.
    wanted = groups.select(*keys, "_low", F.explode(F.array_distinct(F.array(*places))).alias("_rank")).withColumn("_place", F.col("_rank"))
    span = groups.agg(F.max(F.col("_high") - F.col("_low"))).first()[0] or 0
    width = 1
    while width <= span:
        width *= RANGES
    while width > 1:
        width //= RANGES
        part = F.floor((F.col("_value") - F.col("_low")) / width)
        near = held.join(wanted, _same(held, wanted, keys)).select(*[wanted[k] for k in keys], "_low", "_rank", "_place", part.alias("_part"))
        counts = near.filter((F.col("_part") >= 0) & (F.col("_part") < RANGES)).groupBy(*keys, "_low", "_rank", "_place", "_part").agg(F.count("*").alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy(*keys, "_place").orderBy("_part"))  # RANGES rows at most
        found = counts.withColumn("_before", upto - F.col("_n")).filter("_before <= _rank and _rank < _before + _n")
        wanted = stage(found.select(
            *keys, (F.col("_low") + F.col("_part") * width).alias("_low"), (F.col("_rank") - F.col("_before")).alias("_rank"), "_place"), "value_ranges")
    held_at = lambda name: F.max(F.when(F.col("_place") == F.col(name), F.col("_low"))).alias(name)
    placed = wanted.join(groups.select(*[F.col(k).alias(f"_{k}") for k in keys], *places), reduce(
        Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]))
    return placed.groupBy(*keys).agg(*[held_at(name) for name in places])


def middle_places() -> dict[str, Column]:
    """The places of the two middle values, for ``values_at``."""
    return {"lower": F.floor((F.col("_n") - 1) / 2), "upper": F.floor(F.col("_n") / 2)}


def middle_values(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys..., lower, upper): the two middle values of each group, equal where the group has an odd number of values."""
    return values_at(rows, keys, value, middle_places())
