"""Exact quantiles of many columns at once, without gathering a column in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.joins import join_small
from churnlens.session import checkpointed

SKETCH = 10_000  # the sketch places a quantile within 1 / SKETCH of the rows
MARGIN = 10 / SKETCH  # share of the rows ordered on either side of it
WHOLE = 1_000_000  # up to this many rows, one task can hold all values of a column


def exact_quantiles(df: DataFrame, values: Mapping[str, Column], probs: Sequence[float],
                    by: Sequence[str] = (), whole: int = WHOLE) -> DataFrame:
    """Interpolated quantiles: per name an array with one double for each of ``probs``.

    Beyond ``whole`` rows a sketch brackets each quantile, one pass counts the
    values below the brackets, and only the values inside them are ordered;
    smaller tables are aggregated at once, with the same result.  With ``by`` (no
    nulls there) the result has a row per group, else exactly one row.  Null
    values do not count; a column without values gives nulls.
    """
    by, names = list(by), list(values)
    table = df.select(*by, *[x.cast("double").alias(f"_x{i}") for i, x in enumerate(values.values())])
    if table.count() <= whole:
        none = F.array(*[F.lit(None).cast("double")] * len(probs))
        return table.groupBy(*by).agg(*[F.coalesce(F.percentile(f"_x{i}", F.array(*map(F.lit, probs))), none).alias(name)
                                        for i, name in enumerate(names)])
    near = [share for p in probs for share in (max(0.0, p - MARGIN), min(1.0, p + MARGIN))]
    ranges = checkpointed(table.groupBy(*by).agg(*[
        F.struct(F.count(x).alias("n"), F.min(x).alias("low"), F.max(x).alias("high"),
                 F.percentile_approx(x, near, SKETCH).alias("near")).alias(f"_r{i}")
        for i, x in enumerate(f"_x{i}" for i in range(len(names)))]))
    staged = join_small(table, ranges, by) if by else table.crossJoin(F.broadcast(ranges))

    below, inside = [], []
    for i in range(len(names)):
        x, r = F.col(f"_x{i}"), F.col(f"_r{i}")
        for j, p in enumerate(probs):
            low = F.when(r["n"] <= whole, r["low"]).otherwise(r["near"][2 * j])
            high = F.when(r["n"] <= whole, r["high"]).otherwise(r["near"][2 * j + 1])
            item = F.lit(i * len(probs) + j).alias("item")
            below.append(F.struct(item, F.max((r["n"] - 1) * F.lit(p)).alias("place"), F.count_if(x < low).alias("below")))
            inside.append(F.when(x.between(low, high), F.struct(item, x.alias("value"))))
    limits = staged.groupBy(*by).agg(F.array(*below).alias("all")).select(*by, F.inline("all"))
    counts = staged.select(*by, F.inline(F.filter(F.array(*inside), lambda e: e.isNotNull())))
    upto = Window.partitionBy(*by, "item").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.groupBy(*by, "item", "value").agg(F.count("*").alias("n")).withColumn("upto", F.sum("n").over(upto))

    def value_at(place: Column) -> Column:
        end = F.col("below") + F.col("upto")
        return F.max(F.when((place >= end - F.col("n")) & (place < end), F.col("value")))

    place = F.col("place")
    found = counts.join(limits, [*by, "item"]).groupBy(*by, "item").agg(
        F.max(place).alias("place"), value_at(F.floor(place)).alias("a"), value_at(F.ceil(place)).alias("b"))
    part = place - F.floor(place)
    value = F.when(F.col("a") == F.col("b"), F.col("a")).otherwise((1 - part) * F.col("a") + part * F.col("b"))
    return checkpointed(found.withColumn("q", value).groupBy(*by).agg(*[
        F.array(*[F.max(F.when(F.col("item") == i * len(probs) + j, F.col("q"))) for j in range(len(probs))]).alias(name)
        for i, name in enumerate(names)]))
