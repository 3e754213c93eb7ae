"""Places with unusually high or low values, tested against values dealt out at random."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.operators.neighbours import nearest_listings

#: Random groups that the chances are estimated from: one standard error is 0.0012 at most.
GROUPS = 180_000
#: The chance up to which a place counts as hot or cold.
SIGNIFICANT = 0.01


def random_means(values: DataFrame, size: int, seed: int, groups: int = GROUPS) -> np.ndarray:
    """Sorted means of about ``groups`` random groups of ``size`` different rows each (id, excess), or of all rows if there are no more.

    All rows are shuffled and cut into groups, as often as needed. That is done apart in random shares of the rows,
    so no task orders more than about a thousand groups. Of very many rows, only as many groups as asked for are made.
    """
    count = values.count()
    if count <= size:
        return np.array([values.agg(F.avg("excess")).first()[0]] if count else [], float)
    turns = -(-groups // (count // size))
    shares = max(1, count // (1000 * size))
    # With many rows one turn gives more groups than are asked for; whole shares are left out then.
    used = min(shares, -(-shares * groups // (turns * (count // size))) + 1)
    dealt = (values.select("id", "excess", F.explode(F.sequence(F.lit(1), F.lit(turns))).alias("turn"))
             .withColumn("share", F.pmod(F.xxhash64(F.lit(seed), "turn", "id"), F.lit(shares))).where(F.col("share") < used))

    def means(key, frame):
        order = np.random.default_rng([seed, *map(int, key)]).permutation(frame["excess"].to_numpy()[np.argsort(frame["id"].to_numpy(), kind="stable")])
        return pd.DataFrame({"mean": order[:len(order) // size * size].reshape(-1, size).mean(axis=1)})

    found = dealt.groupBy("turn", "share").applyInPandas(means, "mean double")
    return np.sort(found.toPandas()["mean"].to_numpy())


def hot_spots(rows: DataFrame, others: int = 20, seed: int = 42) -> DataFrame:
    """Where the mean excess of a listing and its nearest others is higher or lower than chance gives.

    ``rows`` has id, latitude, longitude and excess. Returns id, excess, local_excess, p_high and p_low (the chances
    that as many listings drawn at random have a mean at least, or at most, as high) and spot: hot, cold or null.
    """
    near = nearest_listings(rows.select("id", F.lit("any").alias("room_type"), "latitude", "longitude", F.col("excess").alias("price_value")), others)
    around = near.groupBy("id").agg(F.sum("comparable_price").alias("total"), F.count("*").alias("n"))
    local = rows.join(around, "id", "left").select(
        "id", "excess", ((F.col("excess") + F.coalesce("total", F.lit(0.0))) / (1 + F.coalesce("n", F.lit(0)))).alias("local_excess"))
    means = random_means(rows.select("id", "excess"), others + 1, seed)

    def judged(frames):
        for frame in frames:
            mean, slack = frame["local_excess"].to_numpy(), 1e-9 * (1 + np.abs(frame["local_excess"].to_numpy()))
            frame["p_high"] = 1 - np.searchsorted(means, mean - slack, "left") / len(means)
            frame["p_low"] = np.searchsorted(means, mean + slack, "right") / len(means)
            yield frame

    chances = local.mapInPandas(judged, "id long, excess double, local_excess double, p_high double, p_low double")
    return chances.withColumn("spot", F.when(F.col("p_high") <= SIGNIFICANT, "hot").when(F.col("p_low") <= SIGNIFICANT, "cold"))
