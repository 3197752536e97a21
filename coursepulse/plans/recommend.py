"""Recommend articles to signed-in users from what users with similar reading requested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.operators.reports import DEFAULT_TYPE, filter_day_type
from coursepulse.operators.sizing import broadcast_if_small
from coursepulse.plans.behaviour import co_visits
from coursepulse.plans.visitors import all_clean_rows, user_number

PICKS = 5
NEIGHBOURS = 50
"""Articles that each article speaks for, the most similar ones."""
READ_PER_TASK = 20_000
"""Articles read, each once for each user, whose candidates one task adds up."""
POPULARITY_WEIGHT = 1e-3
"""Weight of an article's share of readers; it orders what similarity leaves equal or says nothing about."""


def similar_articles(read: DataFrame, readers: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``courseId, similar``: up to ``neighbours`` others with their cosine similarity over the users who read both.

    ``read`` holds distinct ``user_id, courseId`` and ``readers`` the number of users of each article.
    """
    pairs = co_visits(read.select(F.col("user_id").alias("ip"), F.lit("").alias("day"), "courseId"), min_support=1)
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("course_a").alias("courseId"), F.col("course_b").alias("other"), "ip_days"),
        F.struct(F.col("course_b").alias("courseId"), F.col("course_a").alias("other"), "ip_days"),
    )))
    sizes = broadcast_if_small(readers)
    cosine = F.col("ip_days") / F.sqrt(F.col("readers") * F.col("other_readers"))
    scored = both.join(sizes, "courseId").join(
        sizes.toDF("other", "other_readers"), "other"
    ).select("courseId", "other", cosine.alias("similarity"))
    best = Window.partitionBy("courseId").orderBy(F.desc("similarity"), "other")
    return scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= neighbours).groupBy("courseId").agg(
        F.collect_list(F.struct("other", "similarity")).alias("similar"))


def recommend(read: DataFrame, k: int = PICKS) -> DataFrame:
    """``user_id, rank, courseId, score``: the ``k`` best articles that each user hasn't requested yet.

    ``read`` holds ``user_id, courseId``; repeats add nothing. A user's articles speak for those that
    the same users read. Where they say too little, the articles with most readers fill up. Of those,
    a user with ``n`` articles needs the first ``n + k`` only, so the candidates grow with what users
    read. A user gets fewer than ``k`` only if there are no more articles.
    """
    read = read.distinct().checkpoint()
    readers = read.groupBy("courseId").agg(F.count(F.lit(1)).alias("readers")).checkpoint()
    none = F.lit(None).cast("double").alias("similarity")  # marks what the user has read
    spoken = read.join(similar_articles(read, readers), "courseId", "left").select("user_id", F.concat(
        F.array(F.struct(F.col("courseId").alias("other"), none)), F.coalesce("similar", F.array())).alias("candidates"))
    # numbering all articles takes one task: one short row for each article, however long the logs are
    ranked = readers.withColumn("place", F.row_number().over(Window.orderBy(F.desc("readers"), "courseId")))
    users = read.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    popular = users.select("user_id", F.explode(F.sequence(F.lit(1), F.col("n").cast("int") + k)).alias("place")).join(
        broadcast_if_small(ranked.select("place", "courseId")), "place"
    ).select("user_id", F.array(F.struct(F.col("courseId").alias("other"), F.lit(0.0).alias("similarity"))).alias("candidates"))
    # each row read becomes many candidates, so the rows of a task are held to a number, not to their size
    tasks = 1 + read.count() // READ_PER_TASK
    candidates = spoken.unionByName(popular).repartition(tasks, "user_id").select("user_id", F.inline("candidates")).groupBy(
        "user_id", F.col("other").alias("courseId")
    ).agg(F.sum("similarity").alias("similarity"), F.max(F.isnull("similarity")).alias("known")).where("not known")
    share = F.col("readers") / F.lit(max(1, users.count()))
    scored = candidates.join(broadcast_if_small(readers), "courseId").select(
        "user_id", "courseId", F.round(F.col("similarity") + POPULARITY_WEIGHT * share, 12).alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "courseId")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "user_id", "rank", "courseId", "score")


def course_recommendations(spark: SparkSession, folder: str, k: int = PICKS, course_type: str = DEFAULT_TYPE) -> DataFrame:
    """Five further articles for every signed-in user of the site's and the members' logs."""
    rows = filter_day_type(all_clean_rows(spark, folder), None, course_type)
    return recommend(rows.select(user_number().alias("user_id"), "courseId").where(F.col("user_id").isNotNull()), k)
