"""Price seasons: the best cut of each listing's prices into stretches of one level.

A listing's dates come to one row before anything is cut, so the rows that Python
sees are as many as there are listings. The time for a listing grows with the
square of its dates, times its different prices or its segments.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.operators.calendar import calendar_day_values
from nightrate.session import ship_package

#: Costs closer than this, relative to their size, count as equal.
TOLERANCE = 1e-9


def deviations(values: np.ndarray) -> np.ndarray:
    """For every first and last place, the sum of absolute deviations from the median between them.

    That sum is made up of the gaps between neighbouring values, each counted for the values on its smaller side.
    """
    levels = np.unique(values)
    # The smallest type that holds the counts, so that they stay in the processor's cache.
    place = np.arange(len(values) + 1).astype(np.min_scalar_type(-len(values) - 1))
    size = place[1:] - place[:-1, None]
    total, part = np.zeros(size.shape), np.empty(size.shape)
    for low, high in zip(levels[:-1], levels[1:]):
        below = np.append(0, np.cumsum(values <= low)).astype(place.dtype)
        inside = below[1:] - below[:-1, None]
        part[:] = np.minimum(inside, size - inside)
        part *= high - low
        total += part
    return total


def best_cut(values: np.ndarray, strength: float, min_days: int) -> list[int]:
    """Where the segments of least cost end (places after their last values).

    The cost is all deviations from the segments' medians and, for each segment, ``strength`` times the mean
    deviation of all values times the logarithm of their number. Of equal costs, fewer segments win, then the
    earlier end of the first segment that differs.
    """
    n = len(values)
    each = strength * np.abs(values - np.median(values)).mean() * np.log(n)
    if n < 2 * min_days or each == 0:
        return [n]
    cost = deviations(values)
    for i in range(n):
        cost[i, :i + min_days - 1] = np.inf
    # least[i]: the least cost of the values from i on, in any number of segments.
    least = np.append(np.full(n, np.inf), 0.0)
    for i in range(n - min_days, -1, -1):
        least[i] = each + (cost[i, i + min_days - 1:] + least[i + min_days:]).min()
    most = least[0] * (1 + TOLERANCE)
    # rest[k][i]: the least deviations of the values from i on in k segments, up to the first k that costs no more.
    rest = [np.append(np.full(n, np.inf), 0.0), np.append(cost[:, -1], np.inf)]
    while rest[-1][0] + each * (len(rest) - 1) > most:
        rest.append(np.append((cost + rest[-1][1:]).min(axis=1), np.inf))
    count = len(rest) - 1
    ends, at, spent = [], 0, each * count
    for left in range(count - 1, -1, -1):
        end = int(np.argmax(spent + cost[at] + rest[left][1:] <= most))
        spent, at = spent + cost[at, end], end + 1
        ends.append(at)
    return ends


def price_seasons(calendar: DataFrame, strength: float = 3.0, min_days: int = 7) -> DataFrame:
    """Each listing's price segments by date: segment, first_date, last_date, n_days and median_price.

    A date's price is the median of its rows' prices; dates without a price are passed over. Listings without any
    have no rows.
    """
    def cut(frames):
        for frame in frames:
            rows = []
            for listing, dates, prices in zip(frame["listing_id"], frame["dates"], frame["prices"]):
                start = 0
                for number, end in enumerate(best_cut(prices, strength, min_days), 1):
                    rows.append((listing, number, dates[start], dates[end - 1], end - start, float(np.median(prices[start:end]))))
                    start = end
            yield pd.DataFrame(rows, columns=["listing_id", "segment", "first_date", "last_date", "n_days", "median_price"])

    ship_package(calendar.sparkSession)
    daily = calendar_day_values(calendar).where("price_value is not null and date is not null").groupBy("listing_id", "date").agg(
        F.median("price_value").alias("price"))
    series = daily.groupBy("listing_id").agg(F.array_sort(F.collect_list(F.struct("date", "price"))).alias("days"))
    return series.select("listing_id", F.col("days.date").alias("dates"), F.col("days.price").alias("prices")).mapInPandas(
        cut, "listing_id long, segment int, first_date date, last_date date, n_days int, median_price double")
