"""Traffic analyses over the clean log: time profiles, trends, audiences and outliers.

Every count is a request count (repeated lines count each time) unless a
column says it counts distinct values. Daily per-course series are first
reduced to one row per ``(day, courseId)``, so the windows that follow run
over a handful of rows per course, not over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.logline import token, tokens
from coursepulse.operators.geo import UNKNOWN
from coursepulse.operators.reports import DEFAULT_TYPE, filter_day_type
from coursepulse.plans.clean_log import clean_rows, over_clean_log

SHARE_DAY = "2024-03-02"


def _article_rows(spark: SparkSession, folder: str, with_city: bool = False,
                  course_type: str = DEFAULT_TYPE) -> DataFrame:
    return filter_day_type(clean_rows(spark, folder, with_city=with_city), None, course_type)


def daily_course_counts(spark: SparkSession, folder: str, course_type: str = DEFAULT_TYPE) -> DataFrame:
    """Requests per ``(day, courseId)`` of one course type, with ``day_number`` (days since 1970)."""
    counts = _article_rows(spark, folder, course_type=course_type).groupBy("day", "courseId").agg(
        F.count(F.lit(1)).alias("times")
    )
    return counts.withColumn("day_number", F.unix_date(F.to_date("day")))


def hourly_course_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Article requests per course and hour of the site day, over all days."""
    rows = _article_rows(spark, folder)
    return rows.groupBy("day", F.substring("time", 1, 2).cast("int").alias("hour"), "courseId").agg(
        F.count(F.lit(1)).alias("times")
    )


def city_visits_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, bytes and distinct courses per city and day, all course types."""
    rows = clean_rows(spark, folder)
    return rows.groupBy("day", "city").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("traffic").cast("bigint").alias("traffics"),
        F.count_distinct("courseType", "courseId").alias("courses"),
    )


def course_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per course type as parsed (misspellings kept) and day."""
    rows = clean_rows(spark, folder, with_city=False)
    return rows.groupBy("day", "courseType").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("traffic").cast("bigint").alias("traffics")
    )


def course_visits_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each article course's requests against the calendar day before."""
    day_before = Window.partitionBy("courseId").orderBy("day_number").rangeBetween(-1, -1)
    counts = daily_course_counts(spark, folder).withColumn("prev_times", F.sum("times").over(day_before))
    return counts.select(
        "day", "courseId", "times", "prev_times", (F.col("times") - F.col("prev_times")).alias("change")
    )


def rolling_week_visits(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Each article course's requests over the day and the six calendar days before it."""
    counts = daily_course_counts(spark, folder)
    week = Window.partitionBy("courseId").orderBy("day_number").rangeBetween(-(days - 1), 0)
    return counts.select("day", "courseId", "times", F.sum("times").over(week).cast("bigint").alias("week_times"))


def cumulative_course_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of each article course's requests from the first log day on."""
    counts = daily_course_counts(spark, folder)
    upto = Window.partitionBy("courseId").orderBy("day_number").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("day", "courseId", "times", F.sum("times").over(upto).cast("bigint").alias("total_times"))


def course_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct client addresses against requests per article course and day."""
    return _article_rows(spark, folder).groupBy("day", "courseId").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("visitors")
    )


BUCKETS_PER_DOUBLING = 16
"""Resolution of the value buckets used to locate a rank (16 buckets per power of two)."""


def _value_bucket(v):
    """A bucket number that never decreases as the value grows (log scale, sign kept)."""
    magnitude = F.floor(F.log2(F.abs(v).cast("double") + 1) * BUCKETS_PER_DOUBLING)
    return F.signum(v).cast("bigint") * magnitude.cast("bigint")


def nearest_rank(counts: DataFrame, keys: list[str], value: str, fractions: dict[str, float]) -> DataFrame:
    """Exact nearest-rank quantiles of ``value`` per ``keys`` from ``(keys, value, n)`` counts.

    The quantile at fraction p is the least value whose cumulative count
    reaches ``ceil(p * total)``. To keep one large group from being sorted in
    one task, values are first counted per log-scale bucket; the small table
    of bucket totals tells which bucket holds each target rank, and only the
    values of those buckets are then ordered, each bucket on its own.
    The value counts are read twice, so they are checkpointed once (into the
    cluster's shared checkpoint folder) rather than recomputed from the log.
    Returns ``keys``, one column per fraction and ``_max``.
    """
    bucketed = counts.withColumn("_bucket", _value_bucket(F.col(value))).checkpoint()
    per_bucket = bucketed.groupBy(*keys, "_bucket").agg(F.sum("n").alias("_bn"), F.max(value).alias("_bmax"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    cum = per_bucket.withColumns(
        {
            "_after": F.sum("_bn").over(by_bucket.rowsBetween(Window.unboundedPreceding, 0)),
            "_total": F.sum("_bn").over(Window.partitionBy(*keys)),
        }
    )
    targets = cum.select(
        *keys, "_bucket", "_after", "_bn",
        F.explode(F.array(*[F.struct(F.lit(name).alias("q"), F.ceil(F.col("_total") * F.lit(p)).alias("t"))
                            for name, p in fractions.items()])).alias("_target"),
    ).where((F.col("_target.t") <= F.col("_after")) & (F.col("_target.t") > F.col("_after") - F.col("_bn")))
    wanted = targets.select(
        *keys, "_bucket", F.col("_target.q").alias("_q"),
        (F.col("_target.t") - (F.col("_after") - F.col("_bn"))).alias("_rank_in_bucket"),
    )
    in_bucket = bucketed.join(wanted, [*keys, "_bucket"])
    by_value = Window.partitionBy(*keys, "_bucket", "_q").orderBy(value)
    ranked = in_bucket.withColumn("_run", F.sum("n").over(by_value.rowsBetween(Window.unboundedPreceding, 0)))
    picked = ranked.where(F.col("_run") >= F.col("_rank_in_bucket")).groupBy(*keys, "_q").agg(
        F.min(value).alias("_v")
    )
    wide = picked.groupBy(*keys).pivot("_q", list(fractions)).agg(F.first("_v"))
    maxima = per_bucket.groupBy(*keys).agg(F.max("_bmax").alias("_max"))
    return wide.join(maxima, keys)


def traffic_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 95th percentile (nearest rank) and maximum response size per article course and day."""
    counts = _article_rows(spark, folder).groupBy("day", "courseId", "traffic").agg(F.count(F.lit(1)).alias("n"))
    q = nearest_rank(counts, ["day", "courseId"], "traffic", {"p50": 0.5, "p95": 0.95})
    return q.select("day", "courseId", "p50", "p95", F.col("_max").alias("max_traffic"))


def peak_minute(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest minute of each site day (ties to the earliest), all course types."""
    per_minute = clean_rows(spark, folder, with_city=False).groupBy(
        "day", F.substring("time", 1, 5).alias("minute")
    ).agg(F.count(F.lit(1)).alias("requests"))
    best = per_minute.groupBy("day").agg(F.min(F.struct((-F.col("requests")).alias("neg"), "minute")).alias("b"))
    return best.select("day", F.col("b.minute").alias("minute"), (-F.col("b.neg")).alias("requests"))


def city_share_of_course(spark: SparkSession, folder: str, day: str = SHARE_DAY) -> DataFrame:
    """Each city's share of an article course's requests on one day."""
    rows = filter_day_type(clean_rows(spark, folder), day)
    per_city = rows.groupBy("courseId", "city").agg(F.count(F.lit(1)).alias("times"))
    total = F.sum("times").over(Window.partitionBy("courseId"))
    return per_city.select("courseId", "city", "times", (F.col("times") / total).alias("share"))


def top_city_per_course(spark: SparkSession, folder: str) -> DataFrame:
    """For each article course and day, the city sending most requests (ties to the least city)."""
    per_city = _article_rows(spark, folder, with_city=True).groupBy("day", "courseId", "city").agg(
        F.count(F.lit(1)).alias("times")
    )
    best = per_city.groupBy("day", "courseId").agg(
        F.min(F.struct((-F.col("times")).alias("neg"), "city")).alias("b")
    )
    return best.select("day", "courseId", F.col("b.city").alias("city"), (-F.col("b.neg")).alias("times"))


def new_vs_returning_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, distinct client addresses split into first seen that day and seen before.

    An address is new on the day of its first clean row. The window holds one
    row for each day of an address, however many requests it sent.
    """
    day_ips = clean_rows(spark, folder, with_city=False).select("day", "ip").distinct()
    first = F.min("day").over(Window.partitionBy("ip"))
    counts = day_ips.withColumn("first", first).groupBy("day").agg(
        F.count(F.lit(1)).alias("ips"), F.count_if(F.col("day") == F.col("first")).alias("new_ips")
    )
    return counts.select("day", "ips", "new_ips", (F.col("ips") - F.col("new_ips")).alias("returning_ips"))


def daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One line per site day: requests, distinct courses and addresses, bytes, unlocated requests."""
    rows = clean_rows(spark, folder)
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("courseType", "courseId").alias("courses"),
        F.count_distinct("ip").alias("ips"),
        F.sum("traffic").cast("bigint").alias("traffics"),
        F.count_if(F.col("city") == UNKNOWN).alias("unknown_city"),
    )


def crawler_ips(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Addresses sending at least ``min_share`` of a day's clean requests.

    The counts per address are checkpointed, so the log is read once for them and the day totals.
    """
    rows = clean_rows(spark, folder, with_city=False)
    per_ip = rows.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("requests")).checkpoint()
    totals = per_ip.groupBy("day").agg(F.sum("requests").alias("total"))
    joined = per_ip.join(totals, "day")
    return joined.where(F.col("requests") >= F.col("total") * F.lit(min_share)).select(
        "day", "ip", "requests", (F.col("requests") / F.col("total")).alias("share")
    )


def status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per site day, course type and HTTP status class of the clean log.

    The class is the status's first digit followed by ``xx`` (``2xx``, ``4xx``,
    ...) when the status is three digits, else ``other``; failing pages can
    then be read next to the traffic they carry.
    """
    rows = clean_rows(spark, folder, with_city=False)
    status_class = F.when(F.col("status").rlike(r"\A[1-5][0-9]{2}\z"), F.concat(F.substring("status", 1, 1), F.lit("xx")))
    return rows.groupBy("day", "courseType", F.coalesce(status_class, F.lit("other")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("traffic").cast("bigint").alias("traffics")
    )


def request_path_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per site day and request path (token 6, as written), to see what carries the traffic."""
    rows = clean_rows(spark, folder, with_city=False)
    return rows.groupBy("day", token(tokens(F.col("line")), 6).alias("path")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("traffic").cast("bigint").alias("traffics")
    )


def city_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per city and hour of the site day over all days, to compare regional peak hours."""
    hour = F.substring("time", 1, 2).cast("int").alias("hour")
    return clean_rows(spark, folder).groupBy("city", hour).agg(F.count(F.lit(1)).alias("requests"))


def heavy_responses(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` largest responses of each site day with the course and client behind them.

    The literal bound lets Spark keep only ``k`` rows per day in each task
    before the shuffle.
    """
    rows = clean_rows(spark, folder, with_city=False)
    w = Window.partitionBy("day").orderBy(F.col("traffic").desc(), "url", "ip", "time")
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "day", F.col("rank").cast("int"), "traffic", "courseType", "courseId", "url", "ip", "time"
    )




# DuckDB statements of the same analyses, over the raw tables.

_ARTICLE = "courseType = 'article'"
_DAILY_COUNTS = f"SELECT day, courseId, count(*) AS times FROM clean WHERE {_ARTICLE} GROUP BY day, courseId"

HOURLY_COURSE_VISITS_DUCKDB = over_clean_log(
    f'SELECT day, CAST(substr("time", 1, 2) AS INTEGER) AS hour, courseId, count(*) AS times FROM clean '
    f"WHERE {_ARTICLE} GROUP BY ALL"
)
CITY_VISITS_DAILY_DUCKDB = over_clean_log(
    "SELECT day, city, count(*) AS requests, CAST(sum(traffic) AS BIGINT) AS traffics, "
    "count(DISTINCT (courseType, courseId)) AS courses FROM clean GROUP BY day, city"
)
COURSE_TYPE_MIX_DUCKDB = over_clean_log(
    "SELECT day, courseType, count(*) AS requests, CAST(sum(traffic) AS BIGINT) AS traffics FROM clean GROUP BY ALL"
)
COURSE_VISITS_TREND_DUCKDB = over_clean_log(
    f", t AS ({_DAILY_COUNTS}) SELECT a.day, a.courseId, a.times, b.times AS prev_times, a.times - b.times AS change "
    "FROM t a LEFT JOIN t b ON b.courseId = a.courseId AND CAST(b.day AS DATE) = CAST(a.day AS DATE) - 1"
)
ROLLING_WEEK_VISITS_DUCKDB = over_clean_log(
    f", t AS ({_DAILY_COUNTS}) SELECT a.day, a.courseId, a.times, CAST(sum(b.times) AS BIGINT) AS week_times "
    "FROM t a JOIN t b ON b.courseId = a.courseId AND CAST(b.day AS DATE) BETWEEN CAST(a.day AS DATE) - 6 "
    "AND CAST(a.day AS DATE) GROUP BY a.day, a.courseId, a.times"
)
CUMULATIVE_COURSE_VISITS_DUCKDB = over_clean_log(
    f", t AS ({_DAILY_COUNTS}) SELECT a.day, a.courseId, a.times, CAST(sum(b.times) AS BIGINT) AS total_times "
    "FROM t a JOIN t b ON b.courseId = a.courseId AND b.day <= a.day GROUP BY a.day, a.courseId, a.times"
)
COURSE_UNIQUE_VISITORS_DUCKDB = over_clean_log(
    f"SELECT day, courseId, count(*) AS requests, count(DISTINCT ip) AS visitors FROM clean WHERE {_ARTICLE} GROUP BY ALL"
)
TRAFFIC_QUANTILES_DUCKDB = over_clean_log(
    f", r AS (SELECT day, courseId, traffic, row_number() OVER (PARTITION BY day, courseId ORDER BY traffic) AS pos, "
    f"count(*) OVER (PARTITION BY day, courseId) AS n FROM clean WHERE {_ARTICLE}) "
    "SELECT day, courseId, max(traffic) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS p50, "
    "max(traffic) FILTER (WHERE pos = CAST(ceil(0.95 * n) AS BIGINT)) AS p95, max(traffic) AS max_traffic "
    "FROM r GROUP BY day, courseId"
)
PEAK_MINUTE_DUCKDB = over_clean_log(
    ', m AS (SELECT day, substr("time", 1, 5) AS minute, count(*) AS requests FROM clean GROUP BY ALL) '
    "SELECT day, arg_min(minute, (-requests, minute)) AS minute, max(requests) AS requests FROM m GROUP BY day"
)
CITY_SHARE_OF_COURSE_DUCKDB = over_clean_log(
    ", c AS (SELECT courseId, city, count(*) AS times FROM clean WHERE day = '2024-03-02' AND "
    f"{_ARTICLE} GROUP BY ALL) SELECT courseId, city, times, times / sum(times) OVER (PARTITION BY courseId) AS share FROM c"
)
TOP_CITY_PER_COURSE_DUCKDB = over_clean_log(
    f", c AS (SELECT day, courseId, city, count(*) AS times FROM clean WHERE {_ARTICLE} GROUP BY ALL) "
    "SELECT day, courseId, arg_min(city, (-times, city)) AS city, max(times) AS times FROM c GROUP BY day, courseId"
)
NEW_VS_RETURNING_IPS_DUCKDB = over_clean_log(
    ", d AS (SELECT DISTINCT day, ip FROM clean), f AS (SELECT ip, min(day) AS first_day FROM d GROUP BY ip) "
    "SELECT d.day, count(*) AS ips, count(*) FILTER (WHERE f.first_day = d.day) AS new_ips, "
    "count(*) FILTER (WHERE f.first_day < d.day) AS returning_ips FROM d JOIN f ON f.ip = d.ip GROUP BY d.day"
)
DAILY_OVERVIEW_DUCKDB = over_clean_log(
    "SELECT day, count(*) AS requests, count(DISTINCT (courseType, courseId)) AS courses, count(DISTINCT ip) AS ips, "
    "CAST(sum(traffic) AS BIGINT) AS traffics, count(*) FILTER (WHERE city = 'unknown') AS unknown_city "
    "FROM clean GROUP BY day"
)
CRAWLER_IPS_DUCKDB = over_clean_log(
    ", c AS (SELECT day, ip, count(*) AS requests, sum(count(*)) OVER (PARTITION BY day) AS total FROM clean GROUP BY day, ip) "
    "SELECT day, ip, requests, requests / total AS share FROM c WHERE requests >= 0.01 * total"
)
HEAVY_RESPONSES_DUCKDB = over_clean_log(
    ', r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY traffic DESC, url, ip, "time") AS INTEGER) '
    'AS rank, traffic, courseType, courseId, url, ip, "time" FROM clean) SELECT * FROM r WHERE rank <= 10'
)
REQUEST_PATH_MIX_DUCKDB = over_clean_log(
    "SELECT day, string_split(rtrim(line, ' '), ' ')[7] AS path, count(*) AS requests, "
    "CAST(sum(traffic) AS BIGINT) AS traffics FROM clean GROUP BY ALL"
)
CITY_HOUR_PROFILE_DUCKDB = over_clean_log(
    "SELECT city, CAST(substr(time, 1, 2) AS INTEGER) AS hour, count(*) AS requests FROM clean GROUP BY ALL"
)
STATUS_MIX_DUCKDB = over_clean_log(
    "SELECT day, courseType, CASE WHEN regexp_full_match(status, '[1-5][0-9]{2}') THEN substr(status, 1, 1) || 'xx' "
    "ELSE 'other' END AS status_class, count(*) AS requests, CAST(sum(traffic) AS BIGINT) AS traffics "
    "FROM clean GROUP BY ALL"
)
