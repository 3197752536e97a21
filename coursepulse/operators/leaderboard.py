"""Named top-k leaderboards as compact JSON, one per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.leaderboard import leaderboard_json
from coursepulse.operators import reports as R
from coursepulse.operators.sizing import broadcast_if_small


def leaderboards(day_counts: DataFrame, catalog: DataFrame, days: DataFrame, k: int = R.TOP_K) -> DataFrame:
    """``day, leaderboard``: for each row of ``days``, the JSON array of its ``k`` most visited
    courses (ties to the smaller id) as ``{"name", "value"}``; ``[]`` for a day without rows.

    Each day is cut to ``k`` rows before names are attached, so the JSON
    aggregation handles at most ``k`` rows per day.
    """
    top = R.top_k_per_day(day_counts.select("day", "courseId", "times"), k)
    names = broadcast_if_small(catalog.select("courseId", "name"))
    named = top.join(names, "courseId", "left")
    boards = named.groupBy("day").agg(leaderboard_json(F.col("rank"), F.col("name"), F.col("times")).alias("lb"))
    return days.join(boards, "day", "left").select("day", F.coalesce("lb", F.lit("[]")).alias("leaderboard"))
