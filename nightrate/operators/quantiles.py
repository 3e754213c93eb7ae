"""Exact quantiles of large columns without gathering a column in one task or on the driver.

The quantile at probability q over n values is the linearly interpolated
value at 0-based position q·(n−1) of the sorted values (for q = 0.5 the middle
value, or the mean of the two middle values), as Spark's ``percentile`` and
``median`` define it. Those aggregates hold every distinct value of a group in
one buffer, which does not scale for continuous columns over a whole table.

Here each wanted position is kept between two values, and every distributed
pass narrows them: approximate quantiles on an even grid show between which
grid values the position lies, which leaves well under a hundredth of the rows.
Once a bracket surely holds no more than ``max_values`` rows, they are fetched and
sorted. Three passes do for a billion rows, and what reaches the driver does not
grow with them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1_000
MAX_VALUES = 10_000


def _grid(x, steps: int):
    """Smallest value, approximate quantiles at 1/steps, 2/steps …, and the largest value."""
    inner = F.percentile_approx(x, [i / steps for i in range(1, steps)], 10 * steps)
    return F.concat(F.array(F.min(x)), inner, F.array(F.max(x)))


def _bracket(grid: list[float], rank: int, n: int) -> tuple[float, float, int]:
    """Grid values around the 0-based ``rank`` of n values, and the most rows that lie between them.

    Grid values are off by at most a tenth of a step, so one step and one rank to spare are enough.
    """
    steps = len(grid) - 1
    low = max(0, (rank - 1) * steps // n - 1)
    high = min(steps, math.ceil((rank + 2) * steps / n) + 1)
    return grid[low], grid[high], (high - low + 1) * n // steps + 2


def exact_quantiles(long: DataFrame, probs: list[float], steps: int = STEPS, max_values: int = MAX_VALUES) -> dict:
    """``{(key, q): value}`` over a (key, x) DataFrame; null x ignored; None for keys without values."""
    data = long.select("key", F.col("x").cast("double").alias("x")).where(F.col("x").isNotNull())
    key_type = data.schema["key"].dataType.simpleString()
    sizes, found, wanted = {}, {}, []
    for row in data.groupBy("key").agg(F.count("*").alias("n"), _grid(F.col("x"), steps).alias("grid")).collect():
        sizes[row.key] = row.n
        ranks = {r for q in probs for r in (math.floor(q * (row.n - 1)), math.ceil(q * (row.n - 1)))}
        wanted += [(row.key, rank, *_bracket(row.grid, rank, row.n)) for rank in sorted(ranks)]
    while wanted:
        brackets = data.sparkSession.createDataFrame(
            [(i, key, a, b, rows <= max_values) for i, (key, _, a, b, rows) in enumerate(wanted)],
            f"i int, key {key_type}, a double, b double, few boolean")
        inside = (F.col("x") > F.col("a")) & (F.col("x") < F.col("b"))
        passed = data.join(F.broadcast(brackets), "key").groupBy("i").agg(
            F.count_if(F.col("x") <= F.col("a")).alias("up_to_a"), F.count_if(inside).alias("n"),
            F.collect_list(F.when(inside & F.col("few"), F.col("x"))).alias("values"),
            _grid(F.when(inside & ~F.col("few"), F.col("x")), steps).alias("grid")).collect()
        narrower = []
        for row in passed:
            key, rank, a, b, rows = wanted[row.i]
            within = rank - row.up_to_a
            if within < 0 or within >= row.n:
                found[key, rank] = a if within < 0 else b
            elif rows <= max_values:
                found[key, rank] = sorted(row["values"])[within]
            else:
                narrower.append((key, rank, *_bracket(row.grid, within, row.n)))
        wanted = narrower
    result = {}
    for key, n in sizes.items():
        for q in probs:
            position = q * (n - 1)
            low, high = found[key, math.floor(position)], found[key, math.ceil(position)]
            result[key, q] = low + (position - math.floor(position)) * (high - low)
    return result


def exact_medians(df: DataFrame, columns: dict[str, object]) -> dict[str, float | None]:
    """Exact median of each named column expression over ``df``'s rows; None without values."""
    if not columns:
        return {}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("key"), expr.cast("double").alias("x"))
        for name, expr in columns.items()])).alias("s")).select("s.key", "s.x")
    got = exact_quantiles(stacked, [0.5])
    return {name: got.get((name, 0.5)) for name in columns}
