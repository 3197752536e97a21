"""Lasting changes in a course's daily requests, found by cutting its days into stretches of even traffic."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.reports import DEFAULT_TYPE
from coursepulse.plans.clean_log import clean_rows

SHORTEST = 3
"""Days of the shortest stretch."""
TIE = 1e-9
"""Costs that differ by less are the same number, computed in another order."""


def best_cut(counts: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where to end each stretch of daily ``counts`` so that the stretches explain them at the least cost.

    A stretch costs three times the logarithm of the number of days, and each day as much as its count departs from the
    stretch's mean under a Poisson law. Of equally good cuts, the one with the fewest stretches is taken, then the one that
    cuts earliest. The best cut of the last days is worked out first, and then that of ever more days.
    """
    n = len(counts)
    if n < 2 * shortest:
        return [n]
    sums = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    own = np.concatenate([[0.0], np.cumsum(counts * np.log(np.maximum(counts, 1)))])
    cost, parts, follows = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n] = 0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        total, days = sums[ends] - sums[start], ends - start
        spread = own[ends] - own[start] - total * np.log(np.where(total > 0, total, 1) / days) * (total > 0)
        costs = 3 * np.log(n) + 2 * spread + cost[ends]
        good = np.flatnonzero(costs <= costs.min() + TIE * max(1, abs(costs.min())))
        if not np.isfinite(costs.min()):
            continue
        pick = good[parts[ends[good]].argmin()]  # the first of those with the fewest stretches
        cost[start], parts[start], follows[start] = costs[pick], parts[ends[pick]] + 1, ends[pick]
    cuts = [int(follows[0])]
    while cuts[-1] < n:
        cuts.append(int(follows[cuts[-1]]))
    return cuts


def level_shifts(counts: DataFrame, first_day: int, last_day: int, shortest: int = SHORTEST) -> DataFrame:
    """``courseId, from_day, to_day, level`` for each stretch of each course between two day numbers.

    ``counts`` holds ``courseId, day_number, times`` for days with requests; all others count as 0.
    """

    @F.pandas_udf("array<struct<start: int, end: int, level: double>>")
    def stretches(days: pd.Series, times: pd.Series) -> pd.Series:
        out = []
        for at, n in zip(days, times):
            series = np.zeros(last_day - first_day + 1, np.int64)
            series[at - first_day] = n
            cuts = best_cut(series, shortest)
            out.append([{"start": a, "end": b - 1, "level": float(series[a:b].mean())} for a, b in zip([0, *cuts], cuts)])
        return pd.Series(out, dtype=object)

    series = counts.groupBy("courseId").agg(F.collect_list(F.struct("day_number", "times")).alias("s"))  # one entry a day
    day = lambda offset: F.date_format(F.date_from_unix_date(F.lit(first_day) + F.col(offset)), "yyyy-MM-dd")
    return series.select("courseId", F.inline(stretches("s.day_number", "s.times"))).select(
        "courseId", day("start").alias("from_day"), day("end").alias("to_day"), "level")


def traffic_level_shifts(spark: SparkSession, folder: str, course_type: str = DEFAULT_TYPE) -> DataFrame:
    """Stretches of days over which each article course kept its level of requests."""
    counts = clean_rows(spark, folder, with_city=False).groupBy(
        "courseType", "courseId", F.unix_date(F.to_date("day")).alias("day_number")
    ).agg(F.count("*").alias("times")).checkpoint()  # the log is read once
    first_day, last_day = counts.agg(F.min("day_number"), F.max("day_number")).first()
    return level_shifts(counts.where(F.col("courseType") == course_type), first_day or 0, last_day or 0)
